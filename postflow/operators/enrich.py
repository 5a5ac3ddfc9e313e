"""Enrichment stages of the post pipeline: vectors, language, categories, spam labels.

Each stage is a DataFrame function keyed by post hash. Classifiers are
multinomial Naive Bayes models fitted on the posts' current labels and applied to
every post row by row; the vector stage uses feature hashing. Both are ``pyspark.ml`` stages.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions import text as T
from postflow.functions.time import slice_start, slice_tag
from postflow.operators.classify import load_classifier, save_classifier, train_classifier, with_label
from postflow.operators.labels import current_labels
from postflow.operators.posts import distinct_posts, with_channel

EMBED_DIM = 64  # length of the post vector


def with_embedding(df: DataFrame, text: str = "text", out: str = "embedding") -> DataFrame:
    """Add a 64-float vector of ``text`` by feature hashing its lower-cased words.

    ``HashingTF`` counts each whitespace-separated word in bucket
    ``murmur3(word) mod 64`` and ``Normalizer`` scales the counts to unit length,
    both inside the JVM. Equal texts give equal vectors; null, empty and blank
    texts have no words and give zeros; any other text has at least one word, so
    its vector has norm 1.
    """
    tokens = f"_{out}_tokens"
    staged = df.withColumn(tokens, T.words(F.lower(F.col(text))))
    staged = HashingTF(inputCol=tokens, outputCol=f"_{out}_tf", numFeatures=EMBED_DIM).transform(staged)
    staged = Normalizer(inputCol=f"_{out}_tf", outputCol=f"_{out}_unit", p=2.0).transform(staged)
    return staged.withColumn(out, vector_to_array(f"_{out}_unit", "float32")).drop(
        tokens, f"_{out}_tf", f"_{out}_unit"
    )


def text_embed(posts: DataFrame) -> DataFrame:
    return with_embedding(distinct_posts(posts, ["hash", "text"])).select("hash", "embedding")


def post_text_features(posts: DataFrame) -> DataFrame:
    p = distinct_posts(posts, ["hash", "text", "parent_hash"])
    t = F.col("text")
    return p.select(
        "hash",
        T.n_chars(t).alias("n_chars"),
        T.n_words(t).alias("n_words"),
        T.n_urls(t).alias("n_urls"),
        T.n_mentions(t).alias("n_mentions"),
        T.n_lines(t).alias("n_lines"),
        F.col("parent_hash").isNotNull().alias("is_reply"),
    )


def text_tokens(text) -> F.Column:
    """Words and boundary-padded character trigrams, tagged so the two kinds never collide."""
    return F.concat(
        F.transform(T.word_tokens(text), lambda w: F.concat(F.lit("w:"), w)),
        F.transform(T.char_ngrams(text, 3), lambda g: F.concat(F.lit("c:"), g)),
    )


def spam_tokens(text) -> F.Column:
    """Distinct lower-cased words: a word's presence, not its repetition, signals spam."""
    return F.array_distinct(T.word_tokens(text))


#: How the model of each label column reads a text, and what it adds to every count.
TOKENS = {"lang": (text_tokens, 0.5), "category": (text_tokens, 1.0), "topic": (text_tokens, 1.0), "spam": (spam_tokens, 0.5)}


def fitted_model(posts: DataFrame, post_labels: DataFrame, column: str, model_dir: str | None = None) -> PipelineModel:
    """The model of a label column saved under ``model_dir``, else one fitted on the labelled posts and saved there.

    Labels are joined before any text is split, so only labelled posts are tokenised.
    """
    path = f"{model_dir}/{column}"
    if model_dir is not None and (saved := load_classifier(posts.sparkSession, path)):
        return saved
    tokens, alpha = TOKENS[column]
    labels = current_labels(post_labels).select("hash", F.col(column).alias("label")).where(F.col("label").isNotNull())
    labelled = distinct_posts(posts, ["hash", "text"]).join(labels, "hash")
    model = train_classifier(labelled.select(tokens(F.col("text")).alias("tokens"), "label"), alpha)
    if model_dir is not None:
        save_classifier(model, path)
    return model


def with_language(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``lang`` to rows with ``text``; it is null for texts without letters."""
    scored = with_label(posts.withColumn("_tokens", text_tokens(F.col("text"))), model, "_tokens", "lang")
    return scored.withColumn("lang", F.when(T.has_letters("text"), F.col("lang"))).drop("_tokens", "lang_prob")


def with_categories(posts: DataFrame, models: dict[str, PipelineModel], min_prob: float = 0.8) -> DataFrame:
    """Add a number for each of ``models`` (by column name), null where its probability is below ``min_prob``."""
    scored = posts.withColumn("_tokens", text_tokens(F.col("text")))
    for column, model in models.items():
        scored = with_label(scored, model, "_tokens", column)
        sure = F.when(F.col(f"{column}_prob") >= min_prob, F.col(column)).cast("bigint")
        scored = scored.withColumn(column, sure).drop(f"{column}_prob")
    return scored.drop("_tokens")


def with_spam(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``spam`` (0 or 1) to rows with ``text``."""
    scored = with_label(posts.withColumn("_tokens", spam_tokens(F.col("text"))), model, "_tokens", "spam")
    return scored.withColumn("spam", F.col("spam").cast("int")).drop("_tokens", "spam_prob")


def detect_language(
    posts: DataFrame, post_labels: DataFrame, training_posts: DataFrame | None = None, model_dir: str | None = None
) -> DataFrame:
    """Language of every post from word and character-trigram Naive Bayes.

    Trained on the current labels with a language of ``training_posts`` (default:
    ``posts``), or loaded from ``model_dir``. Texts without letters get null; a text with
    letters but no known token gets the most common language.
    """
    model = fitted_model(posts if training_posts is None else training_posts, post_labels, "lang", model_dir)
    return with_language(distinct_posts(posts, ["hash", "text"]), model).select("hash", "lang")


def assign_category_topic(
    posts: DataFrame, post_labels: DataFrame, min_prob: float = 0.8, training_posts: DataFrame | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Category (0..11) and topic (0..47) of every post from word and trigram Naive Bayes.

    Trained on the current labels of ``training_posts`` (default: ``posts``) with
    add-one smoothing, or loaded from ``model_dir``. Each is null (the model abstains) when
    the winning class's posterior is below ``min_prob``.
    """
    known = posts if training_posts is None else training_posts
    models = {column: fitted_model(known, post_labels, column, model_dir) for column in ("category", "topic")}
    return with_categories(distinct_posts(posts, ["hash", "text"]), models, min_prob).select("hash", "category", "topic")


def label_posts(
    posts: DataFrame, post_labels: DataFrame, model_dir: str | None = None, training_posts: DataFrame | None = None
) -> DataFrame:
    """Spam label of every post: the known current label, else a Naive Bayes prediction.

    The model is fitted on known labels only (of ``training_posts``, default
    ``posts``), over each post's distinct words. With ``model_dir`` it is saved there, so
    predicted rows can be traced to it, and used again by later runs.
    """
    known = current_labels(post_labels).select("hash", F.col("spam").cast("int").alias("known"), F.lit("label").alias("source"))
    model = fitted_model(posts if training_posts is None else training_posts, post_labels, "spam", model_dir)
    scored = with_spam(distinct_posts(posts, ["hash", "text"]), model).join(known, "hash", "left")
    return scored.select("hash", F.when(F.col("source").isNull(), F.col("spam")).otherwise(F.col("known")).alias("spam"), F.coalesce("source", F.lit("model")).alias("source"))


def score_slices(posts: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """Slice, language, category and spam label of every distinct post from fitted models.

    ``models`` holds one for each of ``lang``, ``category`` and ``spam``. Each row depends on
    its own text only, so a slice scored alone gets the same rows as among others.
    """
    p = distinct_posts(posts, ["hash", "ts", "text"]).select(slice_tag(slice_start("ts")).alias("slice"), "hash", "text")
    scored = with_spam(with_categories(with_language(p, models["lang"]), {"category": models["category"]}), models["spam"])
    return scored.select("slice", "hash", "lang", "category", "spam")


def feature_join(posts: DataFrame, post_labels: DataFrame) -> DataFrame:
    """One row per post: slice tag, author, text statistics, vector and language.

    Statistics and the vector are row-wise over the same distinct posts, so only
    the language stage is joined (by hash).
    """
    p = distinct_posts(posts, ["hash", "fid", "ts", "text", "parent_hash"])
    base = with_embedding(p).select(
        slice_tag(slice_start("ts")).alias("slice"),
        "hash",
        "fid",
        T.n_chars("text").alias("n_chars"),
        T.n_words("text").alias("n_words"),
        F.col("parent_hash").isNotNull().alias("is_reply"),
        "embedding",
    )
    return base.join(detect_language(posts, post_labels), "hash", "left").select(
        "slice", "hash", "fid", "n_chars", "n_words", "is_reply", "embedding", "lang"
    )


def language_share_by_channel(posts: DataFrame, post_labels: DataFrame) -> DataFrame:
    """Share of each detected language (null kept as a group) among a channel's posts."""
    p = with_channel(distinct_posts(posts, ["hash", "root_parent_url"])).where(F.col("channel").isNotNull())
    per = p.join(detect_language(posts, post_labels), "hash", "left").groupBy("channel", "lang").agg(
        F.count(F.lit(1)).alias("n_posts")
    )
    totals = per.groupBy("channel").agg(F.sum("n_posts").alias("total"))
    return per.join(totals, "channel").select(
        "channel", "lang", "n_posts", (F.col("n_posts") / F.col("total")).alias("share")
    )
