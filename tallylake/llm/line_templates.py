"""Remove boilerplate: lines whose template recurs across documents.

Lines are parsed like log messages, using a fixed-depth tree (He et al., "Drain: an online log
parsing approach with fixed depth tree", 2017). Each line is assigned to a leaf by its token count
and leading tokens. Tokens containing digits, email addresses and URLs are masked up front. Within a
leaf, tokens that are frequent at the same position are constants and the rest become wildcards, so
``Posted by Ann on 3 May in News`` becomes ``Posted by <*> on <*> May in News``.

A leaf can contain any number of templates. Lines left without a template are grouped into branches
that each share one more token, and token support is counted again per branch. This repeats on the
unmatched lines until no new template is found.

Frequency counts replace Drain's line-by-line merging, so the result is independent of input order
and a large leaf is distributed like any other aggregation.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.columns import (
    WHITESPACE_PATTERN,
    OperatorInput,
    document_key,
    let,
    evaluate_once,
    index_range,
)
from tallylake.llm.sieve import apply_bloom_filter
from tallylake.operators.frames import union_all
from tallylake.operators.hot_keys import skew_join
from tallylake.storage import Workspace, workspace

WILDCARD = "<*>"
_VARIABLE_PATTERN = r"(?<![^ ])(?=[^ ]*?(?:[0-9@]|://))[^ ]++"
_IRREGULAR_SPACES = ("  ", "\t", "\v", "\f", "\r")


def _count_occurrences(substring: str, text: Column) -> Column:
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    return (removed_bytes / len(substring)).cast("int")


def _normalize_whitespace(line: Column) -> Column:
    """Collapse and trim whitespace. Cheap substring checks let most lines skip the slower regex."""
    is_irregular = reduce(or_, map(line.contains, _IRREGULAR_SPACES))
    return F.trim(
        F.when(
            is_irregular, F.regexp_replace(line, f"{WHITESPACE_PATTERN}+", " ")
        ).otherwise(line)
    )


def _mask_variables(text: Column) -> Column:
    return F.regexp_replace(text, _VARIABLE_PATTERN, WILDCARD)


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and thresholds for detecting recurring line templates.

    ``depth``          number of leading tokens used to assign a line to a leaf
    ``min_documents``  minimum number of documents a template must occur in
    ``min_share``      fraction of a leaf or branch that must share a token for it to be constant
    ``similarity``     fraction of a line's tokens that must be constant to form a template

    A line also needs two constants beyond the leading tokens. Together with the two fractions, this
    keeps unrelated sentences with a common prefix separate, regardless of corpus size.
    """

    depth: int = 2
    min_documents: int = 10
    min_share: float = 0.2
    similarity: float = 0.5

    def _lines(self, docs: DataFrame) -> DataFrame:
        """Split documents into non-blank, whitespace-normalized lines with their ``leaf`` hash."""
        line = F.col("line")
        leaf = F.xxhash64(
            _count_occurrences(" ", line),
            _mask_variables(F.substring_index(line, " ", self.depth)),
        )
        return (
            docs.withColumn("document", document_key())
            .select(
                "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
            )
            .select(
                "document",
                "line_no",
                evaluate_once(_normalize_whitespace(line)).alias("line"),
            )
            .filter("line != ''")
            .withColumn("leaf", leaf)
        )

    def _crowded_lines(self, docs: DataFrame) -> DataFrame:
        """Return masked lines from leaves large enough to contain a recurring template."""
        lines = self._lines(docs)
        frequent_leaves = (
            lines.groupBy("leaf").count().filter(F.col("count") >= self.min_documents)
        )

        def unmask_if_mostly_wildcards(masked: Column) -> Column:
            wildcard_ratio = _count_occurrences(WILDCARD, masked) / (
                _count_occurrences(" ", masked) + 1
            )
            return F.when(1 - wildcard_ratio >= self.similarity, masked).otherwise(
                F.col("line")
            )

        masked = let(_mask_variables(F.col("line")), unmask_if_mostly_wildcards)
        return apply_bloom_filter(lines, frequent_leaves, "leaf").withColumn(
            "line", masked
        )

    def _needed(self, tokens: Column) -> Column:
        """Return the minimum number of constant ``tokens`` required for a template."""
        min_by_similarity = F.ceil(F.size(tokens) * self.similarity).cast("int")
        return F.greatest(min_by_similarity, F.lit(self.depth + 2))

    def _floor(self, tokens: Column) -> Column:
        """Return the minimum ``support`` for one of a line's ``tokens`` to count as constant."""
        node_size = F.array_max(tokens["support"])
        return F.greatest(node_size * self.min_share, F.lit(self.min_documents))

    def _template(self, tokens: Column) -> Column:
        """Build a template from token ``support`` in a node; null if too few are constant."""

        def mask_infrequent_tokens(min_support: Column) -> Column:
            n_constants = F.size(
                F.filter(tokens, lambda token: token["support"] >= min_support)
            )
            template = F.transform(
                tokens,
                lambda t: F.when(t["support"] >= min_support, t["token"]).otherwise(
                    WILDCARD
                ),
            )
            return F.when(
                n_constants >= self._needed(tokens), F.array_join(template, " ")
            )

        return let(self._floor(tokens), mask_infrequent_tokens)

    def _beyond_chance(self, tokens: Column, leaf_supports: Column) -> Column:
        """Check that a branch's template is not just unrelated lines sharing a word by chance.

        It passes if at most one token varies, or if two constants are significantly more frequent
        in the branch than ``leaf_supports`` predicts. The test uses a binomial bound, corrected for
        all pairs that could have co-occurred that often.
        """

        def is_significant(stats: Column) -> Column:
            branch_size = stats[0]
            leaf_size = stats[1]
            min_support = stats[2]

            def is_correlated(support: Column, leaf_support: Column) -> Column:
                expected = branch_size * leaf_support / leaf_size
                n_absent = branch_size - support
                log_combinations = F.coalesce(
                    -n_absent * F.log(n_absent / branch_size), F.lit(0)
                )
                log_trials = F.log(leaf_size * F.pow(F.size(tokens), 2) / expected)
                return (support >= min_support) & (
                    support * F.log(support / expected) > log_combinations + log_trials
                )

            correlated = F.filter(
                F.zip_with(tokens["support"], leaf_supports, is_correlated),
                lambda flag: flag,
            )
            constants = F.filter(tokens, lambda token: token["support"] >= min_support)
            return (F.size(correlated) >= 2) | (F.size(tokens) - F.size(constants) <= 1)

        stats = F.array(
            F.array_max(tokens["support"]),
            F.array_max(leaf_supports),
            self._floor(tokens),
        )
        return let(stats, is_significant)

    def _branches(self, tokens: Column) -> Column:
        """Return the branches of a line's frequent ``tokens``; null if too few for a template."""
        frequent = F.filter(tokens, lambda token: token["support"].isNotNull())
        return F.when(
            F.size(frequent) >= self._needed(tokens),
            F.array_distinct(frequent["branch"]),
        )

    def _counted(self, variants: DataFrame, work: Workspace) -> DataFrame:
        """Count token support per ``node`` (leaf or branch) and derive each variant's ``template``.

        Tokens that occur in exactly the same lines map to the same ``branch``.
        """
        tokens = variants.select(
            "node",
            "variant",
            "uses",
            F.posexplode(F.split("line", " ")).alias("place", "token"),
        )
        tokens = tokens.withColumn("slot", F.xxhash64("node", "place", "token"))
        supports = tokens.groupBy("slot").agg(
            F.sum("uses").alias("support"),
            F.bit_xor(F.xxhash64("variant")).alias("branch"),
        )
        supports = work.store(
            supports.filter(F.col("support") >= self.min_documents), "supports"
        )
        sorted_tokens = F.sort_array(
            F.collect_list(F.struct("place", "token", "support", "branch"))
        )
        return (
            skew_join(tokens, supports, ["slot"], spread_by=["variant"])
            .groupBy("node", "variant", "uses")
            .agg(sorted_tokens.alias("tokens"))
            .select(
                "*", evaluate_once(self._template(F.col("tokens"))).alias("template")
            )
        )

    def _in_leaves(self, variants: DataFrame, work: Workspace) -> DataFrame:
        """Assign leaf templates. Unmatched variants keep their line and get ``branches`` to try."""
        tokens = F.col("tokens")
        template = F.col("template")
        return self._counted(variants, work).select(
            "variant",
            "uses",
            F.coalesce(template, F.array_join(tokens["token"], " ")).alias("template"),
            F.when(template.isNull(), self._branches(tokens)).alias("branches"),
            F.when(template.isNull(), tokens["support"]).alias("in_leaf"),
        )

    def _in_branches(self, unmatched: DataFrame, work: Workspace) -> DataFrame:
        """Like ``_in_leaves``, but use each variant's largest branch that yields a template."""
        candidates = unmatched.selectExpr(
            "*", "template AS line", "explode(branches) AS node"
        )
        best_templates = (
            self._counted(candidates, work)
            .filter("template IS NOT NULL")
            .join(unmatched.select("variant", "in_leaf"), "variant")
            .filter(self._beyond_chance(F.col("tokens"), F.col("in_leaf")))
            .groupBy("variant")
            .agg(
                F.expr(
                    "max_by(template, struct(array_max(tokens.support), node)) AS claim"
                )
            )
        )
        return unmatched.join(best_templates, "variant", "left").select(
            "variant",
            "uses",
            F.coalesce("claim", "template").alias("template"),
            F.when(F.col("claim").isNull(), F.col("branches")).alias("branches"),
            "in_leaf",
        )

    def _templates(self, lines: DataFrame, work: Workspace) -> DataFrame:
        """Return the ``template`` for each ``variant`` (distinct masked line)."""
        variants = lines.groupBy(F.col("leaf").alias("node"), "variant", "line")
        variants = work.store(variants.agg(F.count("*").alias("uses")), "variants")
        parsed = self._in_leaves(variants, work)
        resolved = []
        prev_unmatched_count = 0
        while True:
            parsed, stats = work.store_and_measure(
                parsed, "templates", unclaimed="count(branches)"
            )
            if stats["unclaimed"] in (0, prev_unmatched_count):
                return union_all([*resolved, parsed]).select("variant", "template")
            resolved.append(parsed.filter("branches IS NULL"))
            prev_unmatched_count = stats["unclaimed"]
            parsed = self._in_branches(parsed.filter("branches IS NOT NULL"), work)

    def recurring_lines(self, docs: DataFrame) -> DataFrame:
        """Return one row per line with a recurring template.

        The columns are the ``document`` key, zero-based ``line_no``, ``template``, and
        ``is_first``, which marks the document with the lowest ``doc_id`` for that template.
        """
        with workspace(docs.sparkSession, "line-templates") as work:
            lines = self._crowded_lines(OperatorInput(docs, "doc_id", "text").rows)
            lines = work.store(lines, "lines").withColumn(
                "variant", F.unhex(F.md5("line"))
            )
            templates = self._templates(lines, work)
            parsed = skew_join(
                lines.select("document", "line_no", "variant"), templates, ["variant"]
            )
            parsed = work.store(parsed.drop("variant"), "parsed")
            recurring = (
                parsed.groupBy("template")
                .agg(
                    F.expr("count(DISTINCT document) AS n"),
                    F.expr("min(document.doc_id) first"),
                )
                .filter(F.col("n") >= self.min_documents)
            )
            matches = skew_join(
                parsed, work.store(recurring, "recurring"), ["template"], "inner"
            )
            is_first = "document.doc_id <=> first AS is_first"
            return work.keep(
                matches.selectExpr("document", "line_no", "template", is_first), "lines"
            )


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = True
) -> DataFrame:
    """Remove lines with a recurring template from ``text`` and add ``n_dropped_lines``.

    With ``keep_first``, each template is retained in the first document that contains it, so
    heavily duplicated text is not lost entirely. All other lines are unchanged.

    Blank lines are never dropped, and null text stays null. A text that loses every line becomes
    empty. Duplicate rows count as one document and get the same result. Null ids sort last.
    """
    source = OperatorInput(docs, "doc_id", "text")
    recurring = tree.recurring_lines(docs)
    lines_to_drop = (
        recurring.filter("NOT is_first") if keep_first else recurring
    ).groupBy("document")
    lines_to_drop = lines_to_drop.agg(F.collect_set("line_no").alias("dropped"))

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(index_range(F.size(lines)), "dropped")
        return F.array_join(
            F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    joined_df = source.rows.withColumn("document", document_key()).join(
        lines_to_drop, "document", "left"
    )
    is_unchanged = F.col("dropped").isNull()
    return source.restore(
        joined_df,
        text=F.when(is_unchanged, F.col("text")).otherwise(
            let(F.split("text", "\n"), rebuild_text)
        ),
        n_dropped_lines=F.when(is_unchanged, 0)
        .otherwise(F.size("dropped"))
        .cast("bigint"),
    )
