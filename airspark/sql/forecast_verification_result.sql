SELECT * FROM verification
