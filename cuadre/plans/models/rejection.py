"""Train a rejection classifier and score newer expense reports so that high-risk ones are reviewed first."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import day_of, timestamp_ntz_literal
from cuadre.functions.documents import POSTED, REJECTED, has_status, line_amount
from cuadre.functions.money import coalesce_zero
from cuadre.operators.running import with_running_aggregates, running_sum
from cuadre.parameters import YEAR_START, Day, parse_day
from cuadre.sources.publication import VersionedDataset
from cuadre.sources.schemas import LINES, REPORTS
from cuadre.sources.tables import read_tables
from cuadre.sources.workspace import resolve_job_folder, materialize_and_measure


def _log_scale(value: Column) -> Column:
    return F.log1p(F.greatest(value.cast("double"), F.lit(0.0)))


def build_report_features(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the `rejected` label and the `features` available at submission time for each dated report."""
    line_stats = lines.groupBy(F.col("legalizacion").alias("codigo")).agg(
        F.count("*").alias("line_count"),
        F.sum(F.abs(line_amount())).cast("double").alias("claimed"),
        F.sum(F.abs("valorsinfactura")).cast("double").alias("uninvoiced"),
        F.max(day_of("fecharealgasto")).alias("last_spent"),
    )
    days_late = F.datediff(F.coalesce("fecha", day_of("fechaaplicacion")), "last_spent")
    features = [
        F.col("anexo") == 0,
        F.try_divide("uninvoiced", "claimed"),
        _log_scale(F.least(coalesce_zero(days_late), F.lit(90))),
        days_late.isNull(),
        _log_scale(F.col("claimed")),
        _log_scale(F.col("line_count")),
    ]
    return (
        reports.filter(F.col("fechaaplicacion").isNotNull())
        .join(line_stats, "codigo", "left")
        .select(
            "codigo",
            "fechaaplicacion",
            F.when(has_status(REJECTED), True)
            .when(has_status(POSTED), False)
            .alias("rejected"),
            F.array(
                *(coalesce_zero(feature.cast("double")) for feature in features)
            ).alias("features"),
        )
    )


def _to_labeled_vectors(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.col("rejected").cast("double"),
        }
    )


def fit_rejection_model(
    train_df: DataFrame, rejected: int, accepted: int
) -> PipelineModel:
    """Fit a logistic regression, or predict a constant Laplace-smoothed rate if either class is missing."""
    if rejected and accepted:
        return Pipeline(
            stages=[LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4)]
        ).fit(_to_labeled_vectors(train_df))
    smoothed_rate = (rejected + 1) / (rejected + accepted + 2)
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {smoothed_rate}D AS risk FROM __THIS__")]
    )


def score_reports(model: PipelineModel, reports: DataFrame) -> DataFrame:
    """Predict the rejection `risk` for each row produced by `build_report_features`."""
    scored = model.transform(_to_labeled_vectors(reports))
    risk = (
        F.col("risk")
        if "risk" in scored.columns
        else vector_to_array(F.col("probability"))[1]
    )
    return scored.select("codigo", "rejected", risk.alias("risk"))


def compute_auc(scores: DataFrame) -> DataFrame:
    """Compute ROC `auc`: the fraction of rejected-accepted pairs in which the rejected report scores higher.

    Ties count as half. Uses a cumulative count ordered by risk to avoid a cross join.
    """
    counts = scores.groupBy(F.lit(0).alias("all"), "risk").agg(
        F.count_if("rejected").alias("rejected"),
        F.count_if(~F.col("rejected")).alias("accepted"),
    )
    distribution = scores.withColumn("all", F.lit(0))
    cumulative = with_running_aggregates(
        counts,
        ["all"],
        ["risk"],
        {"accepted_so_far": running_sum("accepted")},
        distribution,
    )
    u_statistic = F.sum(
        F.col("rejected") * (F.col("accepted_so_far") - F.col("accepted") / 2)
    )
    rejected = coalesce_zero(F.sum("rejected"))
    accepted = coalesce_zero(F.sum("accepted"))
    auc = F.try_divide(u_statistic, rejected.cast("double") * accepted)
    return cumulative.agg(
        rejected.alias("rejected"), accepted.alias("accepted"), auc.alias("auc")
    )


def report_rejection_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    score_from: Day = YEAR_START,
) -> DataFrame:
    """Train on labeled reports dated before `score_from` and score later reports with the saved model.

    The dataset version contains the `model`, the scores as `rows` and their AUC as `quality`.
    """
    is_past = F.col("fechaaplicacion") < timestamp_ntz_literal(parse_day(score_from))
    rejected = F.col("rejected")
    examples, class_counts = materialize_and_measure(
        build_report_features(*read_tables(spark, source, REPORTS, LINES)),
        "report-features",
        rejected=F.count_if(is_past & rejected),
        accepted=F.count_if(is_past & ~rejected),
    )
    with VersionedDataset(
        spark, resolve_job_folder(spark, output, "report_rejection_model")
    ).replace() as version:
        fit_rejection_model(
            examples.filter(is_past & rejected.isNotNull()), **class_counts
        ).save(f"{version.path}/model")
        saved_model = PipelineModel.load(f"{version.path}/model")
        scores = version.write(
            "rows", score_reports(saved_model, examples.filter(~is_past))
        )
        version.write("quality", compute_auc(scores))
        return scores
