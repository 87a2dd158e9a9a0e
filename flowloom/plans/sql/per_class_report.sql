SELECT * FROM $class_report
