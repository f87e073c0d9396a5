SELECT film_id, date_id, title FROM dim_films
