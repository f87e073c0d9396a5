SELECT cast_id, film_id, full_name FROM dim_cast
