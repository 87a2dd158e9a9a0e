SELECT * FROM $value_information WHERE distinct_values < 100
