"""Analytics over the analytics team's own logs: messages, tickets, work
reviews, releases and the JSON-lines security audit log.

These tables feed the dashboard's team pages.  Ordered reports use global
top-k (``orderBy().limit()``, planned as per-task top-k plus a merge) and
per-group top-k windows (Spark trims each group to k rows before the
shuffle); nothing is sorted as a whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import norm_text


def unique_messages(messages: DataFrame) -> DataFrame:
    """Messages with replayed copies removed (copies share msg_id)."""
    return messages.dropDuplicates(["msg_id"])


def message_filter(messages: DataFrame, agents=("eng_1", "sci_1"), types=("task", "review_request"),
                   phases=("features", "modelling")) -> DataFrame:
    """Messages sent or received by the agents, of the given types and phases."""
    m = unique_messages(messages)
    cond = ((F.col("from_agent").isin(*agents) | F.col("to_agent").isin(*agents))
            & F.col("msg_type").isin(*types) & F.col("phase").isin(*phases))
    return m.filter(F.coalesce(cond, F.lit(False))).select(
        "msg_id", "ts", "from_agent", "to_agent", "msg_type", "phase")


def message_flow_matrix(messages: DataFrame) -> DataFrame:
    """Counts for every (sender, receiver) pair, zero where no message passed.

    The receiver axis is a short list of agent names; it is gathered with
    ``collect_set`` and exploded next to each sender, so the full matrix is
    built without joining two data tables.
    """
    m = unique_messages(messages)
    counts = (m.filter(F.col("to_agent").isNotNull())
              .groupBy("from_agent", "to_agent").agg(F.count(F.lit(1)).alias("n")))
    receivers = m.filter(F.col("to_agent").isNotNull()).agg(F.collect_set("to_agent")).scalar()
    grid = (m.select("from_agent").distinct()
            .select("from_agent", F.explode(receivers).alias("to_agent")))
    return (grid.join(counts, ["from_agent", "to_agent"], "left")
            .select("from_agent", "to_agent", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def message_volume_by_type(messages: DataFrame) -> DataFrame:
    return unique_messages(messages).groupBy("msg_type").agg(F.count(F.lit(1)).alias("n"))


def _busiest(df: DataFrame, col: str, role: str) -> DataFrame:
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    best = counts.agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col(col).alias("agent"))).alias("b"))
    return best.filter(F.col("b").isNotNull()).select(
        F.lit(role).alias("role"), F.col("b.agent").alias("agent"), (-F.col("b.neg")).cast("bigint").alias("n"))


def busiest_agents(messages: DataFrame) -> DataFrame:
    """Top sender and top receiver (ties to the alphabetically smallest agent)."""
    m = unique_messages(messages)
    return _busiest(m, "from_agent", "sender").unionByName(_busiest(m, "to_agent", "receiver"))


def _newest_first() -> list[Column]:
    return [F.col("ts").desc(), F.col("msg_id").desc()]


def message_pages(messages: DataFrame, page: int = 2, page_size: int = 30) -> DataFrame:
    """One page of the log, newest first, with the position in the whole order."""
    start = (page - 1) * page_size
    rows = unique_messages(messages).orderBy(*_newest_first()).offset(start).limit(page_size)
    w = Window.orderBy(*_newest_first())
    return rows.select("msg_id", "ts", "from_agent", "to_agent", "msg_type", "content",
                       (F.row_number().over(w) + F.lit(start)).cast("bigint").alias("position"))


def actions_per_agent_phase(messages: DataFrame) -> DataFrame:
    """Message volume per sending agent and per phase (null phase kept)."""
    m = unique_messages(messages)
    pairs = m.select(F.inline(F.array(
        F.struct(F.lit("agent").alias("dimension"), F.col("from_agent").alias("value")),
        F.struct(F.lit("phase").alias("dimension"), F.col("phase").alias("value")))))
    return pairs.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))


def channel_feed(messages: DataFrame, per_channel: int = 40, overall: int = 50) -> DataFrame:
    """Newest messages per phase channel ('general' without phase) and overall."""
    m = unique_messages(messages).withColumn("feed", F.coalesce(F.col("phase"), F.lit("general")))
    w = Window.partitionBy("feed").orderBy(*_newest_first())
    sizes = m.groupBy("feed").agg(F.count(F.lit(1)).alias("n_in_feed"))
    per = (m.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= per_channel)
           .join(sizes, "feed"))
    total = m.select(F.count(F.lit(1))).scalar()
    top = m.orderBy(*_newest_first()).limit(overall)
    allfeed = top.select(F.lit("all").alias("feed"), "msg_id", "ts", "from_agent",
                         F.row_number().over(Window.orderBy(*_newest_first())).alias("position"),
                         total.alias("n_in_feed"))
    cols = ["feed", "msg_id", "ts", "from_agent", "position", "n_in_feed"]
    return per.select(*cols).unionByName(allfeed.select(*cols))


def ticket_kpis(tickets: DataFrame) -> DataFrame:
    """Ticket counts by status and completion percentage per phase and overall ('ALL').

    A rollup on phase produces the per-phase rows and the total in one
    aggregation.
    """
    s = norm_text("status")
    agg = tickets.rollup("phase").agg(
        F.grouping("phase").alias("g"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "done").alias("done"),
        F.count_if(s == "open").alias("open"),
        F.count_if(s == "in_progress").alias("in_progress"),
        F.count_if(~s.isin("done", "open", "in_progress") | s.isNull()).alias("other"))
    return agg.select(F.when(F.col("g") == 1, F.lit("ALL")).otherwise(F.col("phase")).alias("phase"),
                      "total", "done", "open", "in_progress", "other",
                      (100.0 * F.col("done") / F.col("total")).alias("completion_pct"))


def _approves_prefix() -> Column:
    return F.upper(F.trim(F.col("verdict"))).startswith("APPROVED")


def review_approval_stats(reviews: DataFrame) -> DataFrame:
    """Approval rate per phase and overall; a review approves when its verdict starts with APPROVED."""
    agg = reviews.rollup("phase").agg(
        F.grouping("phase").alias("g"),
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(_approves_prefix()).alias("n_approved"))
    return agg.select(F.when(F.col("g") == 1, F.lit("ALL")).otherwise(F.col("phase")).alias("phase"),
                      "n_reviews", "n_approved",
                      (F.col("n_approved") / F.col("n_reviews")).alias("approval_rate"),
                      (F.col("n_approved") == F.col("n_reviews")).alias("all_approved"))


SEVERITIES = ["critical", "major", "minor", "info"]


def findings_by_severity(reviews: DataFrame) -> DataFrame:
    """Findings per review by severity, computed on the array without exploding it."""
    f = F.coalesce(F.col("findings"), F.array())

    def is_severity(level: str):
        return lambda x: F.coalesce(F.lower(F.trim(x.getField("severity"))) == level, F.lit(False))

    counts = {s: F.size(F.filter(f, is_severity(s))) for s in SEVERITIES}
    known = sum(counts.values(), F.lit(0))
    return reviews.select("review_id", F.size(f).alias("n_findings"),
                          *[counts[s].alias(f"n_{s}") for s in SEVERITIES],
                          (F.size(f) - known).alias("n_unknown"))


def _promotions(releases: DataFrame) -> DataFrame:
    """One row per (release, artefact actually promoted)."""
    return (releases.select("release_id", "ts", "phase", "final_approver",
                            F.explode(F.array_distinct("promoted")).alias("artifact"))
            .filter(F.col("artifact").isNotNull()))


def prod_artifacts_by_phase(releases: DataFrame) -> DataFrame:
    """Artefacts in production per phase of their latest promotion."""
    p = _promotions(releases)
    w = Window.partitionBy("artifact").orderBy(F.col("ts").desc(), F.col("release_id").desc())
    latest = p.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return latest.groupBy("phase").agg(F.count(F.lit(1)).alias("n_artifacts"),
                                       F.sort_array(F.collect_list("artifact")).alias("artifacts"))


def artifact_versions(releases: DataFrame) -> DataFrame:
    """Each promotion of an artefact: one version, numbered only when versions are read."""
    return _promotions(releases).select("artifact", "release_id", "ts", "final_approver")


def version_summary(versions: DataFrame) -> DataFrame:
    """Count and latest version per artefact; versions are numbered by ts, then release_id.

    A release that arrives late takes its place in that order.
    """
    latest = F.max_by(F.struct(F.col("release_id"), F.col("ts"), F.col("final_approver")), F.struct("ts", "release_id"))
    return versions.groupBy("artifact").agg(F.count(F.lit(1)).alias("versions"), latest.alias("l")).select(
        "artifact", "versions", F.col("versions").alias("latest_version"),
        F.col("l.release_id").alias("latest_release_id"), F.col("l.ts").alias("latest_ts"),
        F.col("l.final_approver").alias("final_approver"))


def reviews_per_release(releases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Work reviews in the phase of each release (reviews pre-counted per phase)."""
    per_phase = reviews.groupBy("phase").agg(F.count(F.lit(1)).alias("n_reviews"))
    return (releases.select("release_id", "phase").join(per_phase, "phase", "left")
            .select("release_id", "phase", F.coalesce(F.col("n_reviews"), F.lit(0)).cast("bigint").alias("n_reviews")))


def _approves_exact() -> Column:
    return F.upper(F.trim(F.col("verdict"))).isin("APPROVED", "APPROVED_WITH_COMMENTS")


def promotion_decisions(reviews: DataFrame, releases: DataFrame) -> DataFrame:
    """Release gate per artefact: promote only when every dev review approves."""
    names = releases.select(F.explode("artifacts").alias("artifact")).filter(F.col("artifact").isNotNull()).distinct()
    dev = (reviews.filter(F.col("env") == "dev").groupBy("artifact")
           .agg(F.count(F.lit(1)).alias("n_reviews"), F.count_if(_approves_exact()).alias("n_approved")))
    out = names.join(dev, "artifact", "left").select(
        "artifact", F.coalesce(F.col("n_reviews"), F.lit(0)).cast("bigint").alias("n_reviews"),
        F.coalesce(F.col("n_approved"), F.lit(0)).cast("bigint").alias("n_approved"))
    return out.withColumn("promote", (F.col("n_reviews") > 0) & (F.col("n_approved") == F.col("n_reviews")))


# Fields of the audit events that the reports read.
AUDIT_SCHEMA = ("event string, ts string, type string, detail string, source string, `table` string, "
                "filename string, `rows` bigint, size_mb double, triggered_by string, _corrupt string")


def parse_audit_lines(lines: DataFrame) -> DataFrame:
    """Parse each JSON line; ``ok`` is false for empty, truncated or non-object lines."""
    j = F.from_json("line", AUDIT_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    t = F.trim(F.col("line"))
    parsed = lines.select("line_id", j.alias("j"), t.alias("_t"))
    ok = (F.col("j").isNotNull() & F.col("j._corrupt").isNull()
          & F.col("_t").startswith("{") & F.col("_t").endswith("}"))
    return parsed.select("line_id", F.coalesce(ok, F.lit(False)).alias("ok"), "j.*").drop("_corrupt")


def audit_ts(c: str = "ts") -> Column:
    return F.col(c).try_cast("timestamp")


def recent_audit_events(lines: DataFrame, n: int = 20) -> DataFrame:
    """The n newest parseable events (greatest line_id first)."""
    ev = parse_audit_lines(lines).filter("ok")
    top = ev.orderBy(F.col("line_id").desc()).limit(n)
    return top.select("line_id", "event", audit_ts().alias("ts"),
                      F.row_number().over(Window.orderBy(F.col("line_id").desc())).alias("position"))


def recent_violations(lines: DataFrame, n: int = 20, detail_chars: int = 500) -> DataFrame:
    """The n latest security violations, oldest first, details cut to 500 characters."""
    ev = parse_audit_lines(lines).filter(F.col("ok") & (F.col("event") == "SECURITY_VIOLATION"))
    top = ev.orderBy(F.col("line_id").desc()).limit(n)
    return top.select("line_id", audit_ts().alias("ts"), "type",
                      F.substring("detail", 1, detail_chars).alias("detail"), "source",
                      F.row_number().over(Window.orderBy("line_id")).alias("position"))


def status_progress(tickets: DataFrame, messages: DataFrame, n: int = 8) -> DataFrame:
    """The n newest team activities with their position, each carrying the ticket status:
    tickets done, all tickets and the done percentage (scalar subqueries).

    The activities are a global top-n, planned as per-task top-n plus a merge.
    """
    s = norm_text("status")
    total = tickets.select(F.count(F.lit(1))).scalar()
    done = tickets.select(F.count_if(s == "done")).scalar()
    latest = unique_messages(messages).orderBy(*_newest_first()).limit(n)
    return latest.select(
        F.row_number().over(Window.orderBy(*_newest_first())).alias("position"),
        "msg_id", "ts", "from_agent", "msg_type", "phase",
        done.alias("done"), total.alias("total"),
        F.when(total > 0, 100.0 * done / total).otherwise(F.lit(0.0)).alias("done_pct"))
