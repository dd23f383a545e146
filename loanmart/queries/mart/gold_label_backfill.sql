SELECT * FROM labels
