SELECT row_no, subscription_progress FROM measured_extract
