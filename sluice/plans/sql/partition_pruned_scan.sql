-- The trips of vendor 2.
SELECT vendor_id, trip_id, trip_distance, fare_amount, store_and_fwd_flag FROM taxi_trips WHERE vendor_id = 2
