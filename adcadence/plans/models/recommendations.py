"""Recommend songs using cluster-based collaborative filtering.

Users are assigned to a fixed number of clusters (the ``taste`` column) by label propagation over
the user-song graph. Each cluster has one ranking of all songs, and a user is recommended the
top-ranked songs they haven't played. No user-user or song-song pairs are generated, so the cost is
linear in the number of distinct plays.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import array_index_of
from adcadence.functions.times import timestamp_literal
from adcadence.operators.frames import skew_aware_join, top_n_per_group
from adcadence.operators.running import with_preceding_aggregates
from adcadence.plans.activity.events import get_valid_plays
from adcadence.sources.scratch import IterationState, materialize

NUM_CLUSTERS = 24
NUM_ITERATIONS = 3
# Weight of global popularity in a song's score.
POPULARITY_WEIGHT = 0.1

_SCORE_SCALE = 1_000_000


def recommend_songs(plays: DataFrame, history_until: datetime, top_n: int) -> DataFrame:
    """Recommend ``top_n`` unplayed songs to each user with history and flag those played later."""
    is_history = F.col("played_at") < timestamp_literal(history_until)
    interactions = materialize(
        get_valid_plays(plays)
        .filter(F.isnotnull("song_name"))
        .groupBy("user_id", "song_name")
        .agg(
            F.bool_or(is_history).alias("known"),
            F.bool_or(~is_history).alias("played_later"),
        )
    )
    history = interactions.filter("known").select("user_id", "song_name")
    user_clusters = assign_user_clusters(history)
    recommendations = _select_top_unplayed(
        history,
        user_clusters,
        materialize(_rank_songs_by_cluster(history, user_clusters)),
        top_n,
    )
    return (
        recommendations.join(
            interactions.filter("played_later"), ["user_id", "song_name"], "left"
        )
        .select("user_id", "position", "song_name", "score", "played_later")
        .fillna({"played_later": False})
    )


def assign_user_clusters(history: DataFrame) -> DataFrame:
    """Return each user's cluster (``taste``) and song count (``songs``).

    Clusters are seeded with the players of the most popular songs. Each iteration reassigns a user
    to the cluster in which their songs are most common. The user's own plays are excluded to avoid
    biasing the score towards their current cluster.
    """
    player_counts = history.groupBy("song_name").count()
    seed_songs = [
        name
        for name, _ in player_counts.orderBy(F.desc("count"), "song_name").head(
            NUM_CLUSTERS
        )
    ]
    rarest_seed_index = F.max(
        array_index_of(F.lit(seed_songs).cast("array<string>"), F.col("song_name"))
    )
    song_count = F.count("*").alias("songs")
    state = IterationState()
    user_clusters = state.save(
        history.groupBy("user_id").agg(song_count, rarest_seed_index.alias("taste"))
    )
    for _ in range(NUM_ITERATIONS):
        labelled_history = skew_aware_join(
            history, user_clusters.drop("songs"), ["user_id"]
        )
        scores = F.array(
            *(
                _cluster_score(cluster_id, prior)
                for cluster_id, prior in enumerate(
                    _compute_cluster_priors(user_clusters)
                )
            )
        )
        user_clusters = state.save(
            skew_aware_join(
                labelled_history,
                _count_players_by_cluster(labelled_history),
                ["song_name"],
            )
            .groupBy("user_id")
            .agg(song_count, scores.alias("votes"))
            .select(
                "user_id",
                "songs",
                array_index_of("votes", F.array_max("votes")).alias("taste"),
            )
        )
    return user_clusters


def _cluster_score(cluster_id: int, prior: float) -> Column:
    """Sum a user's score for a cluster, using scaled integers so it is independent of row order."""
    other_players = F.get("players", cluster_id) - (F.col("taste") == cluster_id).cast(
        "int"
    )
    return F.sum((F.log1p(other_players / (2 * prior)) * _SCORE_SCALE).cast("bigint"))


def _compute_cluster_priors(user_clusters: DataFrame) -> list[float]:
    """Return each cluster's share of the play history, with add-one smoothing to avoid zeros."""
    sizes = dict(user_clusters.groupBy("taste").sum("songs").collect())
    smoothed = [sizes.get(cluster_id, 0) + 1 for cluster_id in range(NUM_CLUSTERS)]
    return [size / sum(smoothed) for size in smoothed]


def _count_players_by_cluster(labelled_history: DataFrame) -> DataFrame:
    cluster_counts = F.array(
        *(
            F.count_if(F.col("taste") == cluster_id)
            for cluster_id in range(NUM_CLUSTERS)
        )
    )
    total_count = F.count("*").alias("audience")
    return labelled_history.groupBy("song_name").agg(
        cluster_counts.alias("players"), total_count
    )


def _rank_songs_by_cluster(history: DataFrame, user_clusters: DataFrame) -> DataFrame:
    """Rank all songs per cluster by size-normalised player count blended with global popularity."""
    cluster_popularity = F.col("players") / F.get(
        F.lit(_compute_cluster_priors(user_clusters)), F.col("taste")
    )
    score = (
        cluster_popularity * (1 - POPULARITY_WEIGHT)
        + F.col("audience") * POPULARITY_WEIGHT
    )
    sort_key = F.struct((-score).alias("deficit"), "song_name")
    scored = (
        _count_players_by_cluster(skew_aware_join(history, user_clusters, ["user_id"]))
        .select(
            "song_name", "audience", F.posexplode("players").alias("taste", "players")
        )
        .select("taste", sort_key.alias("order"), F.lit(1).alias("songs"))
    )
    return with_preceding_aggregates(
        scored, ["taste"], "order", {"songs": F.sum}
    ).select(
        "taste",
        (F.zeroifnull("songs_before") + 1).alias("rank"),
        "order.song_name",
        (-F.col("order.deficit")).alias("score"),
    )


def _select_top_unplayed(
    history: DataFrame, user_clusters: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return each user's ``top_n`` highest-ranked unplayed songs.

    For a user who has played k songs, these lie within the first k + ``top_n`` ranks, so the result
    is exact. Even for a shared account, k is bounded by the size of the song catalogue.
    """
    max_rank = F.col("songs") + top_n
    played = skew_aware_join(
        skew_aware_join(history, user_clusters, ["user_id"]),
        rankings,
        ["taste", "song_name"],
    )
    played_ranks = played.filter(F.col("rank") <= max_rank).select("user_id", "rank")
    candidate_ranks = user_clusters.withColumn(
        "rank", F.explode(F.sequence(F.lit(1), max_rank))
    )
    unplayed_ranks = candidate_ranks.join(
        played_ranks, ["user_id", "rank"], "left_anti"
    )
    top_ranks = top_n_per_group(
        unplayed_ranks, ["user_id"], [F.asc("rank")], top_n, "position"
    )
    return skew_aware_join(top_ranks, rankings, ["taste", "rank"], "inner")
