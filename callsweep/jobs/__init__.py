"""Jobs that write manifests, retained rows, archives and ledgers."""
