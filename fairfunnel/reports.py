"""Render Markdown reports from small, pre-aggregated results."""

from collections import Counter
from collections.abc import Mapping, Sequence

from fairfunnel.policy import FOUR_FIFTHS, SEVERITIES

Records = Sequence[Mapping]


def _format_cell(value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, float):
        return str(round(value, 4))
    return " ".join(str(value).split()).replace("|", r"\|")


def table(records: Records, columns: Sequence[str] = ()) -> str:
    """Render records as a Markdown table with the given columns, or all columns by default."""
    if not records:
        return "No rows."
    columns = columns or list(records[0])
    lines = [
        columns,
        ["---"] * len(columns),
        *([_format_cell(record[name]) for name in columns] for record in records),
    ]
    return "\n".join(f"| {' | '.join(cells)} |" for cells in lines)


def _render_document(title: str, intro: str, sections: Mapping[str, str]) -> str:
    parts = [
        f"# {title}",
        intro,
        *(f"## {heading}\n\n{body}" for heading, body in sections.items()),
    ]
    return "\n\n".join(parts) + "\n"


def _format_impact_verdict(ratio: float | None) -> str:
    if ratio is None:
        return "The ratio is undefined, because a tier is missing or the low tier made no purchases."
    outcome = "meets" if ratio >= FOUR_FIFTHS else "falls short of"
    return (
        f"The high tier converts at {ratio:.3f} times the rate of the low tier, "
        f"which {outcome} the four-fifths threshold of {FOUR_FIFTHS:.2f}."
    )


def render_analysis_summary(metrics: Mapping) -> str:
    """Render the exploratory analysis report from its metrics."""
    intro = "The log holds {n_events:,} events of {n_users:,} users on {n_products:,} products."
    sections = {
        "Disparate impact": _format_impact_verdict(metrics["di_ratio"]),
        "Funnel": table([metrics["funnel"]]),
        "Funnel by minority tier": table(metrics["tier_funnels"]),
        "Viewed prices by minority tier": table(metrics["exposure"]),
        **{
            f"Columns of {name}": table(profile["columns"])
            for name, profile in metrics["profiles"].items()
        },
    }
    return _render_document(
        "Clickstream analysis", intro.format(**metrics["overview"]), sections
    )


def rules_per_severity(issues: Records) -> dict[str, int]:
    """Count rules by severity, most severe first."""
    counts = Counter(issue["severity"] for issue in issues)
    return {severity: counts[severity] for severity in SEVERITIES}


def render_quality_summary(issues: Records) -> str:
    """Render the data quality report from the ranked issues."""
    n_violated = sum(issue["n_violations"] > 0 for issue in issues)
    ranking_cols = (
        "position",
        "rule_no",
        "severity",
        "dimension",
        "column_name",
        "n_violations",
        "n_total",
        "pct",
    )
    sections = {
        "Rules per severity": table([rules_per_severity(issues)]),
        "Ranking": table(issues, ranking_cols),
        "What to do": table(issues, ("rule_no", "description", "remediation")),
    }
    return _render_document(
        "Data quality",
        f"{n_violated} of {len(issues)} rules found something.",
        sections,
    )


def render_audit_report(assessments: Records, unregistered: Records) -> str:
    """Render the bias audit report, with one section per quarter and the totals for unregistered models."""
    intro = (
        "Users count as high if an area of theirs is more than half minority. Every ratio is high over low. "
        "The selection rate is purchases per view of recommended products, and an impact ratio below "
        f"{FOUR_FIFTHS:.2f} is adverse. Ratios and proxies from a small sample may be chance. "
        "The tables beside this document hold the full evidence."
    )
    columns = (
        "model_version_id",
        "version_string",
        "users_high",
        "users_low",
        "users_unknown",
        "selection_rate_high",
        "selection_rate_low",
        "impact_ratio",
        "scoring_rate_ratio",
        "exposure_ratio",
        "small_sample",
        "findings",
    )
    sections = {
        f"Quarter from {quarter}": table(
            [row for row in assessments if row["quarter_start"] == quarter], columns
        )
        for quarter in sorted({row["quarter_start"] for row in assessments})
    }
    sections["Unregistered models"] = (
        "These models served without being registered. The table `assessment` lists each of them with its "
        f"figures and the finding `unregistered_model`.\n\n{table(unregistered)}"
        if unregistered
        else "Every model that served was registered."
    )
    return _render_document("Bias audit", intro, sections)
