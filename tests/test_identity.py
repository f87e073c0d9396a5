import random

from reelmood.operators.identity import identity_groups
from tests.compare import to_sorted_rows


def collect_identity_groups(spark, rows):
    return to_sorted_rows(
        identity_groups(spark.createDataFrame(rows, "id long, id_imdb string"))
    )


def test_long_shuffled_chain_forms_one_connected_component(spark):
    ids = random.Random(0).sample(range(1000, 9000), 400)
    rows = [
        (film_id, f"tt{i + offset}")
        for i, film_id in enumerate(ids)
        for offset in (0, 1)
    ]
    assert collect_identity_groups(spark, rows) == [
        (film_id, min(ids), 400, 401) for film_id in sorted(ids)
    ]


def test_null_and_empty_keys_do_not_link_films(spark):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (None, "a"),
        (None, "b"),
        (5, "a"),
        (6, "b"),
    ]
    assert collect_identity_groups(spark, rows) == [
        (n, n, 1, int(n > 4)) for n in range(1, 7)
    ]


def test_skewed_key_does_not_cause_join_explosion(spark):
    films_df = spark.range(200_000).selectExpr("id", "'tt1' AS id_imdb")
    groups_df = (
        identity_groups(films_df)
        .groupBy("group_id", "group_films", "group_title_keys")
        .count()
    )
    assert to_sorted_rows(groups_df) == [(0, 200_000, 1, 200_000)]
