SELECT * FROM corrected_months
