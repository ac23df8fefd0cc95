SELECT * FROM unvalidated
