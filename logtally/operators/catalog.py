"""The catalog of scenarios each service can log, and validation of observed events against it.

A catalog is maintained manually and has only a few scenarios per service, so they can safely be
collected into one array per service.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.columns import zero_if_null
from logtally.operators.ordered import with_preceding_aggregates
from logtally.operators.skew import fits_broadcast, lookup_join
from logtally.schema import SCHEMAS

# Relative probability of a scenario within its service, by log level.
LEVEL_WEIGHTS = {"INFO": 60, "WARN": 25, "ERROR": 15}
DEFAULT_LEVEL_WEIGHT = 10

# The built-in demo catalog: service, action, level, message, status code and latency bounds.
DEMO_SCENARIOS = (
    ("auth-service", "login", "INFO", "User login successful", 200, 50, 200),
    ("auth-service", "refresh-token", "INFO", "Token refreshed", 200, 30, 100),
    (
        "auth-service",
        "failed-login",
        "WARN",
        "Multiple failed login attempts",
        401,
        100,
        500,
    ),
    (
        "auth-service",
        "db-timeout",
        "ERROR",
        "Connection timeout to database",
        500,
        3000,
        5000,
    ),
    (
        "auth-service",
        "unavailable",
        "ERROR",
        "Authentication service unavailable",
        503,
        5000,
        10000,
    ),
    (
        "payment-service",
        "process",
        "INFO",
        "Payment processed successfully",
        200,
        100,
        300,
    ),
    ("payment-service", "refund", "INFO", "Refund initiated", 200, 150, 400),
    (
        "payment-service",
        "slow-gateway",
        "WARN",
        "Payment gateway slow response",
        200,
        2000,
        4000,
    ),
    (
        "payment-service",
        "gateway-timeout",
        "ERROR",
        "Payment gateway timeout",
        504,
        5000,
        10000,
    ),
    ("payment-service", "insufficient", "ERROR", "Insufficient funds", 402, 80, 200),
    ("api-gateway", "route", "INFO", "Request routed successfully", 200, 20, 100),
    ("api-gateway", "rate-check", "INFO", "Rate limit check passed", 200, 10, 50),
    (
        "api-gateway",
        "high-memory",
        "WARN",
        "High memory usage detected",
        200,
        500,
        1500,
    ),
    (
        "api-gateway",
        "rate-limit",
        "WARN",
        "Rate limit threshold approaching",
        429,
        10,
        30,
    ),
    (
        "api-gateway",
        "upstream-down",
        "ERROR",
        "Upstream service unreachable",
        502,
        5000,
        10000,
    ),
)

_SCENARIO_FIELDS = (
    "scenario_id",
    "action",
    "level",
    "message",
    "status_code",
    "rt_min",
    "rt_max",
)


def build_demo_catalog(spark: SparkSession) -> DataFrame:
    """Build a demo catalog of fifteen scenarios across three services, for use without a custom catalog."""
    rows = [
        (scenario_id, *scenario)
        for scenario_id, scenario in enumerate(DEMO_SCENARIOS, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["scenarios"])


def level_weight() -> Column:
    """Return the weight for the row's log level."""
    cases = (
        F.when(F.col("level") == level, weight)
        for level, weight in LEVEL_WEIGHTS.items()
    )
    return F.coalesce(*cases, F.lit(DEFAULT_LEVEL_WEIGHT))


def by_service(catalog: DataFrame, *extra_fields: str) -> DataFrame:
    """Return one row per service, with its ``scenarios`` as an array in catalog order."""
    scenario = F.struct(*_SCENARIO_FIELDS, *extra_fields)
    return catalog.groupBy("service").agg(
        F.sort_array(F.collect_list(scenario)).alias("scenarios")
    )


def with_service_number(services: DataFrame) -> DataFrame:
    """Add ``service_no`` to ``by_service`` rows, counting from 1 in catalog order."""
    if fits_broadcast(services):
        return services.withColumn(
            "service_no",
            F.row_number().over(Window.orderBy(F.col("scenarios")[0].scenario_id)),
        )
    keyed = services.withColumns(
        {"first_id": F.col("scenarios")[0].scenario_id, "services": F.lit(1)}
    )
    running_counts = with_preceding_aggregates(
        keyed, [], ["first_id"], sums=["services"]
    )
    return running_counts.select(
        *services.columns,
        (F.col("services_before") + 1).cast("int").alias("service_no")
    )


def with_scenarios(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the ``scenarios`` for each row's service, or null if the service is not in the catalog."""
    return lookup_join(df, by_service(catalog), ["service"])


def find_first_scenario(predicate) -> Column:
    """Return the first of the row's ``scenarios`` that satisfies ``predicate``, or null."""
    return F.get(F.filter("scenarios", predicate), 0)


def service_listing(catalog: DataFrame) -> DataFrame:
    """Return one row per service, listing each scenario's action, level and label in catalog order."""
    actions = F.transform(
        "scenarios",
        lambda s: F.struct(
            s.action.alias("action"), s.level.alias("level"), s.message.alias("label")
        ),
    )
    services = with_service_number(by_service(catalog))
    return services.select("service_no", "service", actions.alias("actions"))


def flatten_listing(listing: DataFrame) -> DataFrame:
    """Explode a ``service_listing`` into one row per action."""
    actions = listing.select("service_no", "service", F.posexplode("actions"))
    return actions.select(
        "service_no", "service", (F.col("pos") + 1).alias("action_no"), "col.*"
    )


def match_scenarios(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``scenario``: the service's first scenario whose message is a prefix of the event's message."""
    prefix_match = find_first_scenario(lambda s: F.col("message").startswith(s.message))
    return with_scenarios(events, catalog).withColumn("scenario", prefix_match)


def with_verdict(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``verdict``: the first catalog validation check that the event fails, or ``ok``."""
    scenario = F.col("scenario")
    latency = F.col("response_time_ms")
    verdict = (
        F.when(F.isnull("scenarios"), "unknown_service")
        .when(scenario.isNull(), "unknown_message")
        .when(~F.col("level").eqNullSafe(scenario.level), "wrong_level")
        .when(~F.col("status_code").eqNullSafe(scenario.status_code), "wrong_status")
        .when(latency.between(scenario.rt_min, scenario.rt_max), "ok")
        .otherwise("odd_latency")
    )
    return (
        match_scenarios(events, catalog)
        .withColumn("verdict", verdict)
        .drop("scenarios", "scenario")
    )


def compute_distribution_drift(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each scenario's observed and expected share of its service's matched events."""
    scenario_id = F.col("scenario.scenario_id")
    observed = (
        match_scenarios(events, catalog)
        .groupBy(scenario_id)
        .agg(F.count("*").alias("seen"))
    )
    scenario_counts = catalog.join(observed, "scenario_id", "left").withColumn(
        "events", zero_if_null("seen")
    )
    service_window = Window.partitionBy("service")
    return scenario_counts.select(
        "scenario_id",
        "service",
        "action",
        "events",
        F.try_divide("events", F.sum("events").over(service_window)).alias(
            "observed_share"
        ),
        (level_weight() / F.sum(level_weight()).over(service_window)).alias(
            "expected_share"
        ),
    )
