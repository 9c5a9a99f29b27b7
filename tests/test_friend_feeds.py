"""Personal feeds: a busy author must not bring every thread to every friend."""

from collections import defaultdict

from threadrank.plans.users import feed_candidates, feeds_of_friends


def test_a_busy_author_costs_each_friend_a_few_rows(spark):
    written = {(0, post): 1 + post % 10 for post in range(500)}  # author 0 writes in all threads
    written |= {(author, (author * 7 + i) % 500): 1 + i for author in range(1, 40) for i in range(3)}
    pairs = [(user, 0) for user in range(1, 60)] + [(user, user % 39 + 1) for user in range(1, 60) if user != user % 39 + 1]
    points = spark.createDataFrame([(a, p, n) for (a, p), n in written.items()], "friend bigint, post_id bigint, points bigint")
    friends = spark.createDataFrame(pairs, "user_id bigint, friend bigint")

    assert feed_candidates(friends, points, 3).count() <= 59 * (3 + 3)

    expected = []
    for user in range(1, 60):
        total = defaultdict(int)
        for (author, post), n in written.items():
            total[post] += n * ((user, author) in set(pairs))
        best = sorted((-n, post) for post, n in total.items() if n)[:3]
        expected += [(user, rank, post, -n) for rank, (n, post) in enumerate(best, 1)]
    assert sorted(map(tuple, feeds_of_friends(friends, points, 3).collect())) == expected
