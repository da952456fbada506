-- Each subscription's last row in the extract.
SELECT * EXCLUDE (written)
FROM typed_extract
WHERE student IS NOT NULL AND group_name IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY student, group_name)
