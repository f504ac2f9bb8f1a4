"""Detect benchmark contamination in training documents, allowing changed numbers, names or units.

Both sides are normalized to templates that replace those values with typed placeholders:
``Tom ran 3 miles`` and ``Eve ran five km`` both become ``<name> ran <number> <unit>``. Sliding
windows over the templates are joined by hash. Matching windows with the same offset form an
alignment between a document and an item. An alignment is accepted if its placeholders are
substituted consistently, as in a re-parameterised question, and it has enough literals overall.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.columns import OperatorInput, document_key, evaluate_once
from tallylake.llm.sieve import left_join_sparse, apply_bloom_filter
from tallylake.operators.hot_keys import skew_join
from tallylake.storage import workspace

# Kana and Han, which are written without spaces.
_CJK_RANGE = r"\x{3040}-\x{9FFF}"
# Matches a word, a number, a single CJK character, or a unit symbol.
_TOKEN_PATTERN = "|".join(
    [
        r"[\p{L}\p{M}&&[^" + _CJK_RANGE + "]]++",
        r"[0-9]++(?:[.,][0-9]++)*+",
        r"[\p{N}\p{Sc}%°" + _CJK_RANGE + "]",
    ]
)
# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
# Common units of length, mass, volume, time, speed, temperature, proportion and money.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph ° degree degrees celsius fahrenheit % percent
    $ € £ ¥ cent cents dollar dollars euro euros yen
""".split()
NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"


def tokenize(text: Column) -> Column:
    """Split text into tokens, dropping punctuation and whitespace."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def build_template(tokens: Column) -> Column:
    """Lowercase ``tokens`` and substitute placeholders. Mixed-case words are treated as names."""

    def normalize_token(token: Column, lowered: Column) -> Column:
        return (
            F.when(F.ascii(token).between(48, 57) | lowered.isin(NUMBER_WORDS), NUMBER)
            .when(lowered.isin(UNITS), UNIT)
            .when((token != lowered) & (token != F.upper(token)), NAME)
            .otherwise(lowered)
        )

    return F.zip_with(
        tokens, F.transform(tokens, lambda token: F.lower(token)), normalize_token
    )


def _count_conflicts(slots: Column, kinds: list[str], side: str) -> Column:
    """Count conflicting substitutions: mappings beyond the first for each value on ``side``."""
    selected_slots = F.filter(slots, lambda slot: slot["kind"].isin(kinds))
    pairs = F.transform(
        selected_slots, lambda slot: F.concat_ws(" ", slot["original"], slot["found"])
    )
    return F.size(F.array_distinct(pairs)) - F.size(
        F.array_distinct(selected_slots[side])
    )


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    ``window``         window size in tokens; a shorter item forms a single window
    ``min_literals``   alignments with fewer literal tokens are too generic and must match verbatim
    ``min_tokens``     number of matched item tokens that is sufficient for a match
    ``min_share``      fraction of matched item tokens that is also sufficient
    ``shortest_item``  items with fewer tokens are too short to identify and are ignored
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_share: float = 0.8
    shortest_item: int = 4

    def _keys(self, width: int) -> list[Column]:
        """Return the template and verbatim hashes of the ``width`` tokens starting at ``place``.

        The verbatim hash is null unless the window has few literals. It matches such windows
        case-insensitively, even when there are no literals nearby.
        """
        positions = [F.col("place") + offset for offset in range(width)]
        template = [F.get("template", pos) for pos in positions]
        n_slots = reduce(
            add, (F.coalesce(t.startswith("<").cast("int"), F.lit(1)) for t in template)
        )
        verbatim_hash = F.xxhash64(
            *(F.lower(F.get("tokens", pos)) for pos in positions)
        )
        return [
            F.xxhash64(*template),
            F.when(width - n_slots < self.min_literals, verbatim_hash),
        ]

    def _windowed(self, col_name: str) -> Column:
        return F.slice(col_name, F.col("place") + 1, self.window)

    def _item_windows(self, benchmark: DataFrame) -> DataFrame:
        # Also index the lowercase variant, since names cannot be detected in a single-case copy.
        variants = F.array_distinct(
            F.array(tokenize(F.col("text")), tokenize(F.lower("text")))
        )
        item = F.struct("item_id", F.xxhash64("text").alias("digest"))
        n_tokens = F.size("tokens")
        width = F.least(n_tokens, F.lit(self.window))
        widths = range(min(self.shortest_item, self.window), self.window + 1)
        keys = F.coalesce(
            *(F.when(width == n, F.array(*self._keys(n))) for n in widths)
        )
        all_placeholders = F.forall(
            self._windowed("template"), lambda kind: kind.startswith("<")
        )
        return (
            OperatorInput(benchmark, "item_id", "text")
            .rows.select(item.alias("item"), F.explode(variants).alias("tokens"))
            .filter(n_tokens >= self.shortest_item)
            .select(
                "*", evaluate_once(build_template(F.col("tokens"))).alias("template")
            )
            .select(
                "*", F.explode(F.sequence(F.lit(0), n_tokens - width)).alias("place")
            )
            .select("*", F.posexplode(keys).alias("reading", "key"))
            .filter("key IS NOT NULL")
            .select(
                "key",
                ((F.col("reading") == 0) & all_placeholders).alias("bare"),
                "item",
                n_tokens.alias("item_tokens"),
                F.col("place").alias("item_place"),
                self._windowed("template").alias("kinds"),
                self._windowed("tokens").alias("originals"),
            )
        )

    def _document_windows(self, docs: DataFrame, widths: list[int]) -> DataFrame:
        keys = [key for width in widths or [self.window] for key in self._keys(width)]
        return (
            docs.withColumn("document", document_key())
            .select("document", evaluate_once(tokenize(F.col("text"))).alias("tokens"))
            .withColumn("template", build_template(F.col("tokens")))
            .select("*", F.posexplode_outer("template").alias("place", "first"))
            .select("*", F.explode(F.array(*keys)).alias("key"))
            .filter("key IS NOT NULL")
        )

    def _bare_hits(
        self, matches: DataFrame, windows: DataFrame, placeholder_windows: DataFrame
    ) -> DataFrame:
        """Match placeholder-only windows within the alignments already present in ``matches``.

        They cannot count elsewhere, and would join every list of numbers to every other.
        """
        alignments = matches.selectExpr(
            "document", "item", "place - item_place AS shift"
        ).distinct()
        candidates = skew_join(alignments, placeholder_windows, ["item"], "inner")
        candidates = candidates.withColumn("place", F.expr("item_place + shift")).drop(
            "shift"
        )
        return candidates.join(windows, ["key", "document", "place"])

    def _confirmed(self, matches: DataFrame) -> DataFrame:
        """Validate alignments and return the document-item pairs with enough matched tokens."""
        slots = """explode(transform(kinds, (kind, i) -> named_struct(
            'place', item_place + i,
            'kind', kind,
            'original', lower(originals[i]),
            'found', lower(get(found, i)),
            'verbatim', forall(sequence(0, size(kinds) - 1),
                               j -> lower(originals[j]) <=> lower(get(found, j)))))) AS slot"""
        alignments = (
            matches.selectExpr(
                "document", "item", "item_tokens", "place - item_place AS shift", slots
            )
            .groupBy("document", "item", "shift")
            .agg(
                F.min("item_tokens").alias("item_tokens"),
                F.collect_set("slot").alias("slots"),
            )
        )
        slots = F.col("slots")
        # Each name or unit must have a single replacement, and distinct names must stay distinct.
        # Numbers are allowed one conflict, since two quantities may have been equal by chance.
        is_consistent = (
            (_count_conflicts(slots, [NAME, UNIT], "original") == 0)
            & (_count_conflicts(slots, [NAME], "found") == 0)
            & (_count_conflicts(slots, [NUMBER], "original") <= 1)
        )
        verbatim_slots = F.filter(slots, lambda slot: slot["verbatim"])
        literals = F.filter(slots, lambda slot: ~slot["kind"].startswith("<"))
        has_enough_literals = (
            F.size(F.array_distinct(literals["place"])) >= self.min_literals
        )
        matched_slots = F.when(is_consistent & has_enough_literals, slots).otherwise(
            verbatim_slots
        )
        min_matched = F.least(
            F.lit(self.min_tokens), F.ceil(F.col("item_tokens") * self.min_share)
        )
        return (
            alignments.select(
                "document", "item", "item_tokens", F.inline(matched_slots)
            )
            .groupBy("document", "item")
            .agg(
                F.min("item_tokens").alias("item_tokens"),
                F.expr("size(collect_set(place)) AS n_matched"),
                F.expr(
                    "size(collect_set(place) FILTER (WHERE verbatim)) AS n_verbatim"
                ),
            )
            .filter(F.col("n_matched") >= min_matched)
            .select(
                "document", "item.item_id", "item_tokens", "n_matched", "n_verbatim"
            )
        )

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per ``document`` key and matching ``item_id``.

        ``item_tokens`` is the item's length, ``n_matched`` the number of matched tokens, and
        ``n_verbatim`` the number matched in unchanged windows.
        """
        with workspace(docs.sparkSession, "contamination") as work:
            index, stats = work.store_and_measure(
                self._item_windows(benchmark),
                "index",
                widths="collect_set(size(kinds))",
                bare="count_if(bare)",
            )
            input_df = OperatorInput(docs, "doc_id", "text").rows
            windows = self._document_windows(input_df, sorted(stats["widths"]))
            windows = apply_bloom_filter(windows, index, "key").select(
                "key", "document", "place", self._windowed("tokens").alias("found")
            )
            windows = work.store(windows, "windows")
            anchors = index.filter("NOT bare")
            matches = skew_join(
                windows, anchors, ["key"], "inner", spread_by=["document", "place"]
            )
            if stats["bare"]:
                matches = matches.unionByName(
                    self._bare_hits(matches, windows, index.filter("bare"))
                )
            return work.keep(self._confirmed(matches), "leaks")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, the matched ``item_ids``, and whether any is ``reparameterised``.

    ``benchmark`` must have ``item_id`` and ``text``. Null or empty texts on either side never
    match, and an empty benchmark flags nothing. Duplicate rows get the same result. An item with a
    null id still flags a document but is omitted from ``item_ids``.
    """
    source = OperatorInput(docs, "doc_id", "text")
    matches = (
        config.leaks(docs, benchmark)
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.bool_or(F.col("n_verbatim") < F.col("n_matched")).alias("changed"),
        )
    )
    return source.restore(
        left_join_sparse(
            source.rows.withColumn("document", document_key()), matches, "document"
        ),
        contaminated=F.col("item_ids").isNotNull(),
        item_ids=F.coalesce("item_ids", F.array()),
        reparameterised=F.coalesce("changed", F.lit(False)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contamination`` marks as contaminated."""
    source = OperatorInput(docs, "doc_id", "text")
    flagged = flag_contamination(source.rows, benchmark, config)
    return source.restore(flagged.filter("NOT contaminated"))
