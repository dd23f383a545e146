SELECT * FROM requested_months
