SELECT * FROM $stopping_points
