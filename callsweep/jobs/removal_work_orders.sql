SELECT file_kind, node_name, file_path, decision FROM file_decisions
