-- Every trip, columns in the declared order.
SELECT vendor_id, trip_id, trip_distance, fare_amount, store_and_fwd_flag FROM taxi_trips
