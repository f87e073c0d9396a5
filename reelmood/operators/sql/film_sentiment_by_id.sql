SELECT movie_id, title, review_count, positives, negatives, sentiment FROM film_totals
