SELECT film_id, review_id FROM dim_reviews
EXCEPT
SELECT film_id, review_id FROM unscored_film_facts
