"""Naive Bayes intent classifier trained on manually labelled questions."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.assistant.messages import user_questions
from tierforge.assistant.rules import INTENTS
from tierforge.functions.arrays import let
from tierforge.functions.text import terms
from tierforge.models.store import TEST, TRAIN, ModelStore, fold
from tierforge.sources.scratch import stage

HASH_BUCKETS = 2**16


def train_intents(
    messages_df: DataFrame, test_from: Column, store: ModelStore
) -> DataFrame:
    """Train on labelled questions sent before ``test_from`` and return all questions with predictions.

    The model and its test set accuracy are saved to ``store``.
    """
    is_labelled = F.col("intent_label").isin(list(INTENTS))
    questions_df = stage(
        user_questions(
            messages_df,
            "intent_label",
            fold(is_labelled, F.col("sent_at") < test_from).alias("fold"),
        )
    )
    train_df = questions_df.filter(F.col("fold") == TRAIN)
    labels = sorted(
        label for (label,) in train_df.select("intent_label").distinct().collect()
    )
    model = path = None
    if len(labels) > 1:
        label_index = F.array_position(F.lit(labels), F.col("intent_label")) - 1
        model = NaiveBayes().fit(
            _with_features(train_df).withColumn("label", label_index)
        )
        path = store.new_path()
        model.save(path)
    labels = labels or list(INTENTS)[:1]
    store.save({"labels": labels, "path": path})

    predictions_df = _predict(questions_df, model, labels)
    is_correct = (F.col("predicted_intent") == F.col("intent_label")).cast("double")
    store.report(
        predictions_df.filter(F.col("fold") == TEST).agg(
            F.count("*").alias("test_rows"), F.avg(is_correct).alias("accuracy")
        )
    )
    return predictions_df


def predict_intents(questions_df: DataFrame, store: ModelStore) -> DataFrame:
    """Add a ``predicted_intent`` for each ``question`` using the stored model."""
    settings = store.load()
    return _predict(
        questions_df,
        settings["path"] and NaiveBayesModel.load(settings["path"]),
        settings["labels"],
    )


def _predict(
    questions_df: DataFrame, model: NaiveBayesModel | None, labels: list[str]
) -> DataFrame:
    if model is None:
        return questions_df.withColumn("predicted_intent", F.lit(labels[0]))
    predicted_intent = F.get(F.lit(labels), F.col("prediction").cast("int")).alias(
        "predicted_intent"
    )
    return model.transform(_with_features(questions_df)).select(
        *questions_df.columns, predicted_intent
    )


def _with_features(questions_df: DataFrame) -> DataFrame:
    """Add hashed binary unigram and bigram features.

    The first word is often a command, so it also forms a bigram with a start token.
    """

    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words,
            lambda word, i: F.concat_ws(
                " ", F.coalesce(F.get(words, i - 1), F.lit("^")), word
            ),
        )
        return F.concat(words, bigrams)

    tokens = let(terms(F.regexp_replace("question", "[0-9]+", "0")), append_bigrams)
    hashing_tf = HashingTF(
        inputCol="_tokens", outputCol="features", numFeatures=HASH_BUCKETS, binary=True
    )
    return hashing_tf.transform(questions_df.withColumn("_tokens", tokens))
