SELECT * FROM $code_churn
