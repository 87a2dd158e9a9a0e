SELECT * FROM $class_weights
