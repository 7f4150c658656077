"""Did-not-attend risk: a logistic model learnt from what is known at booking time.

Candidate features are only booking-time facts: service, activity,
procedure kind, location, who created the referral, lead time in days
(log-scaled and bucketed), appointment hour and weekday; the model keeps
those that rank held-out bookings.  Outcomes and status history never
enter the features.  Training and scoring are Spark ML pipelines, so both
run distributed over the bookings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import text_in, text_is
from wardline.operators.lookups import decode_lookups
from wardline.plans.bookings import ATTENDED_STATUSES, live_bookings
from wardline.sources.tables import Warehouse

SPLIT_DATE = dt.date(2025, 7, 1)
CATEGORICAL = ["service_name", "activity_name", "procedure_kind", "location_name", "referral_created_by",
               "hour_band", "weekday", "lead_band"]
# Features the model uses.  Service, activity, procedure kind, location,
# referral source and weekday were tried and ranked held-out bookings no
# better than chance, so they only added variance; lead time and hour carry
# the signal.
MODEL_CATEGORICAL = ["lead_band", "hour_band"]


def booking_features(bookings: DataFrame, codes: DataFrame) -> DataFrame:
    """Live bookings with booking-time features and the outcome label (NULL when unlabelled)."""
    rows = decode_lookups(live_bookings(bookings), codes, {"lkp_appt_status": "_outcome"})
    lead = F.greatest(F.datediff("appointment_at", "created_at"), F.lit(0))
    label = F.when(text_is("_outcome", "DNA"), 1.0).when(text_in("_outcome", ATTENDED_STATUSES), 0.0)
    return rows.select(
        F.col("id").alias("booking_id"), "appointment_at",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL[:5]],
        F.hour("appointment_at").cast("string").alias("hour_band"),
        F.dayofweek("appointment_at").cast("string").alias("weekday"),
        F.least(F.floor(F.log2(lead + 1)), F.lit(10)).cast("string").alias("lead_band"),
        F.log1p(lead.cast("double")).alias("log_lead"),
        label.alias("label"))


def dna_pipeline(categorical: list[str] = MODEL_CATEGORICAL) -> Pipeline:
    index = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    onehot = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + ["log_lead"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                               maxIter=50)
    return Pipeline(stages=[*index, onehot, assemble, model])


def train_dna_model(features: DataFrame, split: dt.date = SPLIT_DATE) -> PipelineModel:
    train = features.where(F.col("label").isNotNull() & (F.col("appointment_at") < F.lit(split)))
    return dna_pipeline().fit(train)


def score_bookings(model: PipelineModel, features: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    later = features.where(F.col("appointment_at") >= F.lit(split))
    scored = model.transform(later)
    return scored.select("booking_id", vector_to_array("probability")[1].alias("dna_probability"), "label")


def dna_risk_model(bookings: DataFrame, codes: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Train on labelled bookings before ``split``; score every live booking from ``split`` on."""
    features = booking_features(bookings, codes)
    model = train_dna_model(features, split)
    return score_bookings(model, features, split).select("booking_id", "dna_probability")


def run_dna_risk_model(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return dna_risk_model(wh.bookings, wh.code_lookup)
