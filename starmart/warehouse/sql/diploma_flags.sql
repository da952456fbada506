SELECT row_no, subscription_has_diploma FROM measured_extract
