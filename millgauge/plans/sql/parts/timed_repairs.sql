SELECT *, (epoch_us(resolved_timestamp) - epoch_us(failure_timestamp)) / 6e7 AS minutes FROM repair_log
