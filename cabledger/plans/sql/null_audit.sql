SELECT * FROM audit_table
