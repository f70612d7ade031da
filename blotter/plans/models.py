"""Models trained on the incident tables with Spark ML.

Each model reads typed incident rows, holds out a seeded random fifth of
them for evaluation and reports held-out quality next to a baseline, so a
reader can tell whether the fields carry signal.  Training runs as Spark ML
pipelines over the whole tables; nothing is collected to the driver but the
fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import code_to_int, is_firearm
from blotter.functions.dates import parse_date
from blotter.functions.labels import descent_group
from blotter.functions.text import split_mo_codes
from blotter.plans.calendar import ARREST_STATUSES
from blotter.sources.workspace import shared_root

SEED = 42
HOLDOUT = 0.2

# Reporting delays count as at most this many days, so a mistyped date can't dominate a fit.
MAX_DELAY_DAYS = 3650

# Categorical fields describing where, when and what happened.
CONTEXT_FIELDS = ("area", "hour", "weekday", "premise", "offence", "part")
VICTIM_FIELDS = ("vict_sex", "descent")


def incident_features(incidents: DataFrame) -> DataFrame:
    """Model inputs derived from raw incident rows: categorical text fields and numbers."""
    occurred, reported = parse_date("date_occ"), parse_date("date_rptd")
    t = F.col("time_occ")
    return incidents.select(
        "dr_no",
        F.col("area").cast("string").alias("area"),
        F.when((t >= 0) & (t <= 2359), F.floor(t / 100)).cast("string").alias("hour"),
        F.weekday(occurred).cast("string").alias("weekday"),
        code_to_int("premis_cd").cast("string").alias("premise"),
        F.col("crm_cd").cast("string").alias("offence"),
        F.col("part_1_2").cast("string").alias("part"),
        F.coalesce("vict_sex", F.lit("none")).alias("vict_sex"),
        F.coalesce(descent_group("vict_descent"), F.lit("none")).alias("descent"),
        F.greatest(F.coalesce(F.col("vict_age"), F.lit(0)), F.lit(0)).cast("double").alias("age"),
        F.least(F.greatest(F.datediff(reported, occurred), F.lit(0)), F.lit(MAX_DELAY_DAYS))
        .cast("double")
        .alias("delay_days"),
        is_firearm("weapon_used_cd").alias("firearm"),
        F.col("weapon_used_cd").isNotNull().alias("armed"),
        F.coalesce(F.col("status").isin(*ARREST_STATUSES), F.lit(False)).alias("arrested"),
        F.col("vict_descent"),
        "mocodes",
    )


def _encoders(categorical: tuple[str, ...], numeric: tuple[str, ...]):
    index = StringIndexer(
        inputCols=list(categorical),
        outputCols=[f"{c}_ix" for c in categorical],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    onehot = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in categorical],
        outputCols=[f"{c}_vec" for c in categorical],
        handleInvalid="keep",
    )
    assemble = VectorAssembler(
        inputCols=[f"{c}_vec" for c in categorical] + list(numeric), outputCol="features"
    )
    return [index, onehot, assemble]


def _written(features: DataFrame) -> DataFrame:
    """The narrow feature table, written once for the many passes of indexing, fitting and scoring."""
    shared_root(features.sparkSession)
    return features.checkpoint()


def _binary_model(
    rows: DataFrame, label: str, categorical: tuple[str, ...], numeric: tuple[str, ...], name: str
) -> DataFrame:
    data = _written(rows.select(*categorical, *numeric, F.col(label).cast("double").alias("label")))
    train, test = data.randomSplit([1 - HOLDOUT, HOLDOUT], seed=SEED)
    lr = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0)
    model = Pipeline(stages=[*_encoders(categorical, numeric), lr]).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    return scored.agg(
        F.lit(name).alias("model"),
        F.lit(train.count()).alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg("label").alias("positive_rate"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority_accuracy"),
        F.lit(auc).alias("auc"),
    )


def firearm_involvement_model(incidents: DataFrame) -> DataFrame:
    """Logistic regression: does an incident involve a firearm, from context and victim fields?"""
    rows = incident_features(incidents)
    return _binary_model(
        rows, "firearm", CONTEXT_FIELDS + VICTIM_FIELDS, ("age",), "firearm_involvement"
    )


def arrest_outcome_model(incidents: DataFrame) -> DataFrame:
    """Logistic regression: does a report end in an arrest status, from its recorded fields?"""
    rows = incident_features(incidents).withColumn("armed_flag", F.col("armed").cast("string"))
    return _binary_model(
        rows,
        "arrested",
        CONTEXT_FIELDS + VICTIM_FIELDS + ("armed_flag",),
        ("age", "delay_days"),
        "arrest_outcome",
    )


def victim_descent_imputation(incidents: DataFrame) -> DataFrame:
    """Fill the victim descent group where it is missing or recorded as unknown.

    A multinomial logistic regression learns the descent group from context
    and victim fields on rows where it is known (a fifth held out to report
    accuracy).  Every other row that names a victim, by a sex, an age or a
    descent code, gets the most probable group and its probability; a report
    with none of the three has no victim to describe.
    """
    features = ("area", "hour", "premise", "offence", "vict_sex")
    victim = (F.col("vict_sex") != "none") | (F.col("age") > 0) | F.col("vict_descent").isNotNull()
    rows = _written(incident_features(incidents).where(victim).select("dr_no", *features, "age", "descent"))
    unknown = F.col("descent").isin("none", "Unknown")
    known, wanted = rows.where(~unknown), rows.where(unknown)
    label = StringIndexer(inputCol="descent", outputCol="label")
    lr = LogisticRegression(family="multinomial", maxIter=50, regParam=0.01)
    train, test = known.randomSplit([1 - HOLDOUT, HOLDOUT], seed=SEED)
    model = Pipeline(stages=[label, *_encoders(features, ("age",)), lr]).fit(train)
    accuracy = (
        model.transform(test)
        .agg(F.avg((F.col("prediction") == F.col("label")).cast("double")))
        .scalar()
    )
    groups = model.stages[0].labels
    scored = model.transform(wanted.withColumn("descent", F.lit(groups[0])))
    names = F.array(*[F.lit(g) for g in groups])
    return scored.select(
        "dr_no",
        "area",
        "vict_sex",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("imputed_descent"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
        F.lit(accuracy).alias("holdout_accuracy"),
    )


def offence_from_mo_codes_model(incidents: DataFrame) -> DataFrame:
    """Naive Bayes over the set of MO codes of a report, predicting its offence code.

    Reports without MO codes are left out.  Reports per class and the
    held-out accuracy next to always guessing the most frequent offence.
    """
    rows = (
        incident_features(incidents)
        .withColumn("codes", F.array_distinct(split_mo_codes("mocodes")))
        .where(F.size("codes") > 0)
    )
    rows = _written(rows.select("offence", "codes"))
    train, test = rows.randomSplit([1 - HOLDOUT, HOLDOUT], seed=SEED)
    stages = [
        StringIndexer(inputCol="offence", outputCol="label", handleInvalid="keep"),
        CountVectorizer(inputCol="codes", outputCol="features", binary=True, minDF=2.0),
        NaiveBayes(modelType="multinomial", smoothing=1.0),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    top = train.groupBy("offence").count().orderBy(F.desc("count"), "offence").limit(1)
    top_share = scored.join(top.select("offence"), "offence").count()
    return scored.agg(
        F.lit("offence_from_mo_codes").alias("model"),
        F.lit(train.count()).alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.lit(len(model.stages[0].labels)).alias("classes"),
        F.lit(len(model.stages[1].vocabulary)).alias("mo_codes"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.try_divide(F.lit(top_share), F.count(F.lit(1))).alias("majority_accuracy"),
    )
