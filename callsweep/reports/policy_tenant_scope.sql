SELECT policy_id, domain_uuid, schedule_name, domain_name, retention_days FROM policy_scope
