SELECT row_no, COLUMNS('_date$') FROM typed_extract
