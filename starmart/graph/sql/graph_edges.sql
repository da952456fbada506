SELECT * FROM edges_attended
UNION ALL SELECT * FROM edges_taught_by
UNION ALL SELECT * FROM edges_belongs_to
