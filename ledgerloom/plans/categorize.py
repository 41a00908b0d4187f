"""Assigning purchases to expense categories from their description and amount.

A category is one of the expense categories directly under the ``Expenses``
root.  A transaction is labelled when exactly one of its legs is a debit on
an account in a category's subtree; the label is the nearest category above
that account.  The model is a multinomial Naive Bayes over hashed tokens of
the description and its payee phrase, plus tokens for the exact amount, its
size and the day and month, trained and applied with Spark ML, so both
training (one aggregation of token counts per class) and scoring are
distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.hierarchy import account_paths

# The expense categories purchases are assigned to.
CATEGORIES = ("Groceries", "Housing", "Transport", "Utilities", "Leisure", "Health", "Fees and Charges", "Taxes")
EXPENSE_ROOT = "Expenses"
# Additive smoothing of token counts; light smoothing lets rare but telling
# tokens (a payee, a recurring amount) outweigh common words.
SMOOTHING = 0.1


def category_accounts(accounts: DataFrame, names: Sequence[str] = CATEGORIES, root: str = EXPENSE_ROOT) -> DataFrame:
    """Ids and names of the category accounts directly under the root."""
    roots = accounts.where((F.col("account_name") == root) & F.col("father_account_id").isNull()).select(
        F.col("account_id").alias("_root")
    )
    return accounts.where(F.col("account_name").isin(list(names))).join(
        roots, F.col("father_account_id") == F.col("_root")
    ).select(F.col("account_id").alias("category_id"), F.col("account_name").alias("category"))


def nearest_category(accounts: DataFrame) -> DataFrame:
    """Per account whose ancestry (itself included) holds a category: the
    nearest such category."""
    paths = account_paths(accounts).where(F.col("ancestor_ids").isNotNull())
    steps = paths.select("account_id", F.posexplode("ancestor_ids").alias("_pos", "category_id"))
    hits = steps.join(F.broadcast(category_accounts(accounts)), "category_id")
    return hits.groupBy("account_id").agg(F.min_by("category", "_pos").alias("category"))


def labelled_purchases(
    ledger_entries: DataFrame, transactions: DataFrame, accounts: DataFrame, entry_types: DataFrame
) -> DataFrame:
    """Transactions with exactly one categorized debit leg, with that leg's
    amount, the description, the date and the category."""
    debit = entry_types.where(F.upper("entry_type_name") == "DEBIT").select("entry_type_id")
    legs = ledger_entries.join(F.broadcast(debit), "entry_type_id").join(nearest_category(accounts), "account_id")
    one = legs.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("category").alias("category"), F.first("amount").alias("amount")
    ).where(F.col("_n") == 1)
    return one.join(transactions, "transaction_id").select(
        "transaction_id", "transaction_date", "transaction_description", "amount", "category"
    )


def merchant(description: Column) -> Column:
    """The payee phrase of a bank memo: lower-cased, without card-payment and
    direct-debit wording, references, dates and digits."""
    d = F.lower(F.trim(F.coalesce(description, F.lit(""))))
    d = F.regexp_replace(d, r"^card payment to\s+|^dd\s+", "")
    d = F.regexp_replace(d, r"\s+on\s+\d+$|\s+ref\s+\d+$|\s+\d+$", "")
    return F.trim(F.regexp_replace(d, r"\s+", " "))


def features(df: DataFrame) -> DataFrame:
    """Tokens of a purchase: the words and the whole payee phrase of its
    description, its exact amount, its size on a quarter-power-of-two scale,
    and its day of month and calendar month (standing orders recur on fixed
    days with fixed amounts)."""
    words = F.filter(
        F.split(F.lower(F.coalesce(F.col("transaction_description"), F.lit(""))), r"[^\p{L}]+"),
        lambda w: w != "",
    )
    amount = F.abs(F.col("amount").cast("double"))
    size = F.floor(F.log2(F.greatest(amount, F.lit(0.01))) * 4).cast("string")
    tokens = F.array(
        F.concat(F.lit("payee="), merchant(F.col("transaction_description"))),
        F.concat(F.lit("amount="), F.col("amount").cast("string")),
        F.concat(F.lit("size="), size),
        F.concat(F.lit("day="), F.dayofmonth("transaction_date").cast("string")),
        F.concat(F.lit("month="), F.month("transaction_date").cast("string")),
    )
    return df.withColumn("tokens", F.concat(words, tokens))


def train_and_predict(train: DataFrame, test: DataFrame, num_features: int = 1 << 18) -> DataFrame:
    """Fit on ``train`` and predict the category of every ``test`` row."""
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    model = NaiveBayes(modelType="multinomial", smoothing=SMOOTHING).fit(tf.transform(indexer.transform(features(train))))
    scored = model.transform(tf.transform(features(test)))
    names = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels)
    return names.transform(scored).select(
        "transaction_id", F.col("category").alias("actual_category"), "predicted_category"
    )


def transaction_category_model(
    ledger_entries: DataFrame, transactions: DataFrame, accounts: DataFrame, entry_types: DataFrame, holdout_modulus: int = 5
) -> DataFrame:
    """Train on labelled transactions whose id is not a multiple of
    ``holdout_modulus`` and predict the held-out rest."""
    data = labelled_purchases(ledger_entries, transactions, accounts, entry_types)
    held = F.col("transaction_id") % holdout_modulus == 0
    return train_and_predict(data.where(~held), data.where(held))
