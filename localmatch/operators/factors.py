"""Factor models as tables, and what is computed from them.

A model is one long table ``(kind, id, factors array<float>, bias float)``
with ``kind`` 'user' or 'item'. Scores are ``dot(user, item) + user bias +
item bias``, computed in double precision by native array expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from localmatch.operators.similarity import top_k_similar

MODEL_SCHEMA = "kind string, id bigint, factors array<float>, bias float"


def dot(a, b) -> Column:
    """Inner product of two double arrays (null if either is null)."""
    a = a if isinstance(a, Column) else F.col(a)
    b = b if isinstance(b, Column) else F.col(b)
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def as_double(col: str) -> Column:
    return F.col(col).cast("array<double>")


def standin_model(embeddings: DataFrame, users: DataFrame, providers: DataFrame) -> DataFrame:
    """A fixed factor model built from stored vectors, for scoring without training.

    With E vectors (ids 0 .. E-1): provider p takes vector ``p mod E``
    unless ``p mod 7 = 6``; user u takes ``E - 1 - (u mod E)`` unless
    ``u mod 5 = 4``; biases are 0. Ids without a vector are not in the model.
    """
    e = embeddings.count()
    # A null vector is no vector: ids mapped to it stay outside the model.
    vecs = embeddings.filter(F.col("embedding").isNotNull()).select(
        "vec_id", F.col("embedding").alias("factors")
    )
    user_side = users.select(F.col("id")).filter(F.pmod("id", F.lit(5)) != 4).withColumn(
        "vec_id", F.lit(e - 1) - F.pmod("id", F.lit(e))
    )
    item_side = providers.select(F.col("id")).filter(F.pmod("id", F.lit(7)) != 6).withColumn(
        "vec_id", F.pmod("id", F.lit(e))
    )
    u = user_side.join(vecs, "vec_id").select(F.lit("user").alias("kind"), "id", "factors")
    i = item_side.join(vecs, "vec_id").select(F.lit("item").alias("kind"), "id", "factors")
    return u.unionByName(i).withColumn("bias", F.lit(0.0).cast("float"))


def user_factors(model: DataFrame) -> DataFrame:
    return model.filter((F.col("kind") == "user") & F.col("factors").isNotNull()).select(
        F.col("id").alias("user_id"),
        as_double("factors").alias("user_vec"),
        F.col("bias").cast("double").alias("user_bias"),
    )


def item_factors(model: DataFrame) -> DataFrame:
    return model.filter((F.col("kind") == "item") & F.col("factors").isNotNull()).select(
        F.col("id").alias("item_id"),
        as_double("factors").alias("item_vec"),
        F.col("bias").cast("double").alias("item_bias"),
    )


def predict_scores(model: DataFrame, pairs: DataFrame) -> DataFrame:
    """Scores of given (user_id, item_id) pairs; pairs outside the model are dropped."""
    return (
        pairs.join(user_factors(model), "user_id")
        .join(item_factors(model), "item_id")
        .select(
            "user_id",
            "item_id",
            (dot("user_vec", "item_vec") + F.col("user_bias") + F.col("item_bias")).alias("score"),
        )
    )


def _with_bias(model: DataFrame, kind: str) -> DataFrame:
    """Vectors with ``[bias, 1]`` (items: ``[1, bias]``) appended, so a plain dot product adds both biases.

    They keep the precision the model is stored in; scores are computed in doubles.
    """
    number = model.schema["factors"].dataType.elementType
    tail = [F.col("bias").cast(number), F.lit(1.0).cast(number)]
    vec = F.concat("factors", F.array(*(tail if kind == "user" else reversed(tail))))
    known = model.filter((F.col("kind") == kind) & F.col("factors").isNotNull())
    return known.select("id", vec.alias("vec"))


def top_items_per_user(model: DataFrame, users: DataFrame, k: int = 10,
                       items: DataFrame | None = None, known: DataFrame | None = None) -> DataFrame:
    """Each given user's ``k`` best model items by score (ties by item id).

    ``users`` has ``user_id``; ``items`` optionally restricts the catalogue
    to given ``item_id`` values, and pairs in ``known`` (user_id, item_id) are
    left out. Scores of all items are computed block-wise
    and never stored as pairs.
    """
    u = _with_bias(model, "user").join(users.select(F.col("user_id").alias("id")).distinct(), "id")
    i = _with_bias(model, "item")
    if items is not None:
        i = i.join(items.select(F.col("item_id").alias("id")).distinct(), "id")
    if known is not None:
        known = known.select(F.col("user_id").alias("left_id"), F.col("item_id").alias("right_id"))
    top = top_k_similar(u, i, k, exclude=known)
    return top.select(
        F.col("left_id").alias("user_id"), F.col("right_id").alias("item_id"), "score", "rank"
    )


def precision_at_k(model: DataFrame, positives: DataFrame, k: int = 10,
                   items: DataFrame | None = None) -> DataFrame:
    """Mean over users with positives of (positives in their top ``k``) / ``k``.

    Users are the distinct ``user_id`` of ``positives`` that the model knows;
    users without a hit count as 0. Seen items are not excluded.
    """
    pos = positives.select("user_id", "item_id").distinct()
    known = pos.select("user_id").distinct().join(
        user_factors(model).select("user_id"), "user_id"
    )
    top = top_items_per_user(model, known, k, items)
    hits = top.join(pos, ["user_id", "item_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("hits")
    )
    per_user = known.join(hits, "user_id", "left").select(F.coalesce("hits", F.lit(0)).alias("hits"))
    return per_user.agg(
        F.count(F.lit(1)).alias("users"),
        (F.coalesce(F.sum("hits"), F.lit(0)) / F.lit(float(k))).alias("_sum"),
    ).select(
        F.lit(k).cast("int").alias("k"),
        F.col("users").cast("bigint").alias("users"),
        F.when(F.col("users") > 0, F.col("_sum") / F.col("users")).otherwise(F.lit(0.0)).alias(
            "precision"
        ),
    )


def popularity_precision_at_k(train: DataFrame, test: DataFrame, catalogue: DataFrame,
                              k: int = 10) -> DataFrame:
    """Precision@k of ranking items by distinct training users, ties by item id.

    The baseline any learned model must beat. Every test user gets the same
    top-k list, so only that list (k rows) is broadcast.
    """
    pop = (
        catalogue.select("item_id").distinct()
        .join(train.groupBy("item_id").agg(F.count_distinct("user_id").alias("n")), "item_id", "left")
        .select("item_id", F.coalesce("n", F.lit(0)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("item_id").asc())
        .limit(k)
    )
    users = test.select("user_id").distinct()
    hits = test.select("user_id", "item_id").distinct().join(F.broadcast(pop.select("item_id")), "item_id")
    per_user = users.join(hits.groupBy("user_id").agg(F.count(F.lit(1)).alias("hits")), "user_id",
                          "left")
    return per_user.agg(
        F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("hits"), F.lit(0)).alias("hits")
    ).select(
        F.lit(k).alias("k"),
        "users",
        F.when(F.col("users") > 0, F.col("hits") / (F.col("users") * F.lit(float(k)))).otherwise(0.0)
        .alias("precision"),
    )


def similar_by_model(model: DataFrame, k: int = 10, min_similarity: float = 0.2) -> DataFrame:
    """Each model item's ``k`` most cosine-similar other items above the threshold.

    Only item vectors are compared: tag features never enter.
    """
    known = model.filter((F.col("kind") == "item") & F.col("factors").isNotNull())
    items = known.select("id", F.col("factors").alias("vec"))
    return top_k_similar(items, items, k, cosine=True, min_score=min_similarity, exclude_self=True)
