SELECT * FROM $scaler
