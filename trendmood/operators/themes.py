"""Grouping topics into broad themes by the words of their posts."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.mllib import clustering as rdd_clustering
from pyspark.mllib.linalg import Vectors
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendmood.functions.scores import round_for_comparison
from trendmood.operators.lookup import Lookup
from trendmood.operators.naive_bayes import SentimentModel, classify_terms
from trendmood.operators.ordered import top_k_per_group
from trendmood.operators.posts import with_topic_and_text
from trendmood.operators.preprocessing import Preprocessing
from trendmood.operators.skew import salted_join
from trendmood.workspace import cached, materialize

# The theme of the topics that have too little in common with any other to be placed.
NO_THEME = -1

# Terms are hashed to this many features, which fixes the size of the cluster centres that MLlib broadcasts.
_N_FEATURES = 2**14
_TITLES_PER_TASK = 20_000
_KEYWORDS_PER_TASK = 1_000_000


def topic_keywords(documents: DataFrame, preprocessing: Preprocessing) -> DataFrame:
    """For rows of ``title, terms``, all terms that each title's posts use above their overall rate.

    ``surprise`` is the excess in standard deviations, damped so that one use of a rare term counts for little. Terms
    that no other title uses, such as its own name, say nothing about its theme and are left out.
    """
    uses = documents.selectExpr("title", "explode(array_distinct(terms)) AS term")
    counts = materialize(
        preprocessing.remove_stopwords(uses)
        .groupBy("title", "term")
        .agg(F.count("*").alias("n"))
    )
    by_term, by_title = (
        Lookup.measure(
            materialize(counts.groupBy(key).agg(F.sum("n").alias(f"{key}_n"))),
            [key],
            f"{key}_n",
        )
        for key in ("term", "title")
    )
    excess = (
        by_title.attach(by_term.attach(counts))
        .withColumn(
            "expected",
            F.col("term_n") / max(by_term.total_frequency, 1) * F.col("title_n"),
        )
        .filter("n > expected AND term_n > n")
    )
    surprise = round_for_comparison(F.expr("(n - expected) / sqrt(expected + 1)"))
    return excess.select("title", "term", surprise.alias("surprise"))


def _merge_similar_clusters(
    centres: np.ndarray, sizes: np.ndarray, max_themes: int, min_similarity: float
) -> list[int]:
    """The theme of each cluster, numbered from 0 by descending size, after joining the most similar ones."""
    # Keywords that turn up everywhere by chance would make all clusters look alike, so their mean is taken out.
    sums = (centres - np.average(centres, axis=0, weights=sizes)) * sizes[:, None]
    themes = np.arange(len(centres))
    while len(alive := np.unique(themes)) > 1:
        directions = sums[alive] / np.maximum(
            np.linalg.norm(sums[alive], axis=1, keepdims=True), 1e-12
        )
        similarity = directions @ directions.T - 2 * np.eye(len(alive))
        if similarity.max() < min_similarity and len(alive) <= max_themes:
            break
        kept, joined = alive[
            list(np.unravel_index(similarity.argmax(), similarity.shape))
        ]
        sums[kept] += sums[joined]
        themes[themes == joined] = kept
    by_size = np.argsort(-np.bincount(themes, sizes), kind="stable")
    return np.argsort(by_size)[themes].tolist()


def _keyword_weight() -> Column:
    """A keyword's weight, as a whole number that favours clear excesses without letting one term decide alone."""
    return F.ceil(2 * F.log1p("surprise") ** 2)


def _keyword_vectors(keywords: DataFrame) -> DataFrame:
    """``title, features``, in as many partitions as the number of keywords calls for."""
    sets = (
        keywords.groupBy(
            "title", F.pmod(F.xxhash64("term"), F.lit(16 * _N_FEATURES)).alias("marker")
        )
        .agg(F.max(_keyword_weight()).cast("int").alias("weight"))
        .repartition(math.ceil((keywords.count() + 1) / _KEYWORDS_PER_TASK), "title")
        .groupBy("title")
        .agg(
            F.flatten(F.collect_list(F.array_repeat("marker", "weight"))).alias(
                "markers"
            )
        )
        .sortWithinPartitions("title")
    )
    return (
        HashingTF(inputCol="markers", outputCol="features", numFeatures=_N_FEATURES)
        .transform(sets)
        .drop("markers")
    )


def _fit_centroids(vectors: DataFrame, k: int) -> np.ndarray:
    """Up to ``k`` centres by k-means on the cosine. The iterations run over the vectors' own partitions."""
    # The same partitions in the same order make the seeded choice of first centres repeatable on any cluster.
    n_tasks = math.ceil((vectors.count() + 1) / _TITLES_PER_TASK)
    in_order = vectors.repartition(n_tasks, "title").sortWithinPartitions("title")
    first = (
        KMeans(k=k, distanceMeasure="cosine", maxIter=0, seed=0)
        .fit(in_order)
        .clusterCenters()
    )
    # Only MLlib's RDD interface can go on from given centres.
    points = vectors.rdd.map(lambda row: Vectors.fromML(row.features))
    start = rdd_clustering.KMeansModel(first)
    fitted = rdd_clustering.KMeans.train(
        points,
        len(first),
        maxIterations=10,
        initialModel=start,
        distanceMeasure="cosine",
    )
    return np.array(fitted.clusterCenters)


def _assign_clusters(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """``title, cluster``: the first centre with the greatest cosine."""
    by_feature = np.ascontiguousarray(centres.T / np.linalg.norm(centres, axis=1))
    directions = vectors.sparkSession.sparkContext.broadcast(by_feature)

    def nearest(row: Row) -> tuple[str, int]:
        cosines = (
            row.features.values
            @ directions.value[row.features.indices]
            / row.features.norm(2)
        )
        return row.title, int(cosines.round(12).argmax())

    schema = StructType([vectors.schema["title"]]).add("cluster", "integer")
    return vectors.sparkSession.createDataFrame(vectors.rdd.map(nearest), schema)


def cluster_topics(
    keywords: DataFrame, max_themes: int, min_similarity: float = 0.2
) -> DataFrame:
    """``title, theme`` from the cosine between the hashed weights of all keywords, for the titles that have any.

    K-means tends to lump some themes together and to split others, so it is asked for more clusters than there may
    be themes, and similar ones are then joined.
    """
    if keywords.isEmpty():
        return keywords.select("title", F.lit(NO_THEME).alias("theme"))
    with cached(_keyword_vectors(keywords)) as vectors:
        centres = _fit_centroids(vectors, 3 * max_themes)
        clusters = materialize(_assign_clusters(vectors, centres))
    n_titles = dict(clusters.groupBy("cluster").count().collect())
    sizes = np.array([n_titles.get(cluster, 0) for cluster in range(len(centres))])
    theme = F.get(
        F.lit(_merge_similar_clusters(centres, sizes, max_themes, min_similarity)),
        "cluster",
    )
    return clusters.select("title", theme.alias("theme"))


def sentiment_by_theme(
    posts: DataFrame, model: SentimentModel, max_themes: int = 20, n_terms: int = 8
) -> DataFrame:
    """One row per title with its own figures, its ``theme``, and that theme's figures and strongest keywords."""
    documents = materialize(model.preprocessing.terms(with_topic_and_text(posts)))
    topics = (
        classify_terms(documents, model)
        .groupBy("title")
        .agg(F.count("*").alias("n_posts"), F.avg("score").alias("avg_score"))
    )
    keywords = materialize(topic_keywords(documents, model.preprocessing))
    assigned = cluster_topics(keywords, max_themes)
    themed = materialize(
        topics.join(assigned, "title", "left").fillna(NO_THEME, "theme")
    )

    theme_keywords = (
        salted_join(keywords, assigned, ["title"])
        .groupBy("theme", "term")
        .agg(F.sum(_keyword_weight()).alias("weight"))
    )
    strongest = top_k_per_group(
        theme_keywords, n_terms, ["theme"], [F.desc("weight"), "term"]
    )
    themes = (
        themed.unionByName(strongest, allowMissingColumns=True)
        .groupBy("theme")
        .agg(
            F.expr(
                "sort_array(collect_list(if(term IS NULL, NULL, struct(place, term)))).term AS theme_terms"
            ),
            F.count("title").alias("theme_titles"),
            F.sum("n_posts").alias("theme_posts"),
            F.expr("sum(n_posts * avg_score) / sum(n_posts) AS theme_score"),
        )
    )
    # There is one row per theme.
    return themed.join(F.broadcast(themes), "theme").select(
        "title", "n_posts", "avg_score", *themes.columns
    )
