SELECT quantile_cont(header_length, 0.95) FROM flows WHERE isfinite(header_length)
