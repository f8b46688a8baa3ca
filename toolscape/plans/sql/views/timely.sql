${feed},
timely AS (SELECT * FROM feed WHERE epoch_us(received_at) - epoch_us(observed_at) <= 48 * 3600e6)
