"""Load the unconstrained source into a star schema whose joins never drop or duplicate facts.

Each dimension has one member per natural key, with a stable surrogate key, `member_id`. Its
`origin` is 'source' if the key exists in the source dimension, 'inferred' if it appears only in
facts, and 'unknown' for the default member assigned to facts with a null key.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from tillbook.functions.keys import with_hash_prefix
from tillbook.operators.joins import join_null_safe, join_star, union_all
from tillbook.operators.ranking import rank_rows
from tillbook.schemas import (
    DIMENSION_KEYS,
    FACT_COLUMNS,
    FACT_TABLE,
    SOURCE_SCHEMAS,
    table_schema,
)
from tillbook.scratch import materialize, materialize_and_observe
from tillbook.session import map_concurrently, create_small_dataframe
from tillbook.sources.tables import AppendTable, VersionedTable
from tillbook.warehouse import Warehouse

NAMESPACE = "star"
SURROGATE_KEY_COLUMNS = {
    name: f"{name.removeprefix('dim_')}_id" for name in DIMENSION_KEYS
}

_MEMBER_SCHEMA = table_schema(
    member_id=LongType(), origin=StringType(), first_load=IntegerType()
)
_FACT_SCHEMA = StructType(
    [
        *table_schema(**dict.fromkeys(SURROGATE_KEY_COLUMNS.values(), LongType())),
        *(
            field
            for field in SOURCE_SCHEMAS[FACT_TABLE]
            if not field.name.endswith("_key")
        ),
        *table_schema(load_no=IntegerType(), feed_id=LongType()),
    ]
)


@dataclass(frozen=True)
class StarSchema:
    """The five dimensions and the fact table in a warehouse's `star` namespace."""

    warehouse: Warehouse

    @property
    def facts(self) -> AppendTable:
        """The fact table of sale lines, each with five surrogate keys."""
        return self.warehouse.append_table(NAMESPACE, FACT_TABLE, _FACT_SCHEMA)

    def dimension(self, name: str) -> VersionedTable:
        """Return a dimension table. Only members from the source have attributes."""
        schema = StructType([*_MEMBER_SCHEMA, *SOURCE_SCHEMAS[name]])
        return self.warehouse.versioned_table(NAMESPACE, name, schema)

    def load(
        self, load_no: int, lines: DataFrame, dimensions: Mapping[str, DataFrame]
    ) -> None:
        """Load sale lines and any source dimensions idempotently.

        Lines with a `feed_id` are deduplicated by that id across loads; others are tracked by
        `load_no`. An inferred member keeps its surrogate key when its dimension row arrives late.
        """
        existing = self.facts.read()
        if "feed_id" in lines.columns:
            deduplicated = lines.select("feed_id", *FACT_COLUMNS).distinct()
            new_facts = materialize(
                deduplicated.join(existing.select("feed_id"), "feed_id", "left_anti")
            )
        else:
            is_first_attempt = existing.filter(F.col("load_no") == load_no).isEmpty()
            new_facts = lines.filter(F.lit(is_first_attempt)).withColumn(
                "feed_id", F.lit(None)
            )

        map_concurrently(
            self.warehouse.spark,
            lambda name: self._extend(name, load_no, lines, dimensions.get(name)),
            DIMENSION_KEYS,
        )
        self.facts.append(
            self._with_member_ids(new_facts).withColumn("load_no", F.lit(load_no))
        )

    def member_figures(self) -> DataFrame:
        """Return every dimension member with its fact row count and revenue."""
        members = union_all(
            self.dimension(name)
            .read()
            .withColumns({"dimension": F.lit(name), "source_key": F.col(key)})
            .select("dimension", "source_key", *_MEMBER_SCHEMA.names)
            for name, key in DIMENSION_KEYS.items()
        )
        id_cols = [
            F.col(column).alias(name) for name, column in SURROGATE_KEY_COLUMNS.items()
        ]
        totals = (
            self.facts.read()
            .unpivot("total_price", id_cols, "dimension", "member_id")
            .groupBy("dimension", "member_id")
            .agg(F.count("*").alias("fact_rows"), F.sum("total_price").alias("revenue"))
        )
        measures = [F.zeroifnull(name).alias(name) for name in ("fact_rows", "revenue")]
        joined = members.join(totals, ["dimension", "member_id"], "left")
        return joined.select(*members.columns, *measures)

    def _with_member_ids(self, lines: DataFrame) -> DataFrame:
        lookups, row_counts, id_exprs = {}, {}, {}
        for name, key in DIMENSION_KEYS.items():
            members = self.dimension(name).read()
            id_col = SURROGATE_KEY_COLUMNS[name]
            unknown_id_expr = F.max(F.when(F.isnull(key), F.col("member_id")))
            row_counts[key], unknown_id = members.agg(
                F.count("*"), unknown_id_expr
            ).first()
            lookups[key] = members.select(key, F.col("member_id").alias(id_col))
            id_exprs[id_col] = F.coalesce(id_col, F.lit(unknown_id))
        # Each join replaces a string key with a narrower id, so join dimensions that may need a
        # shuffle last. Every key has a member at this point, so only null keys are unmatched.
        sorted_lookups = {
            key: lookups[key] for key in sorted(row_counts, key=row_counts.get)
        }
        return join_star(lines, sorted_lookups).withColumns(id_exprs)

    def _extend(
        self, name: str, load_no: int, lines: DataFrame, source: DataFrame | None
    ) -> None:
        table = self.dimension(name)
        key = DIMENSION_KEYS[name]
        unknown_member = create_small_dataframe(
            self.warehouse.spark, [(None,)], f"{key} string"
        )
        fact_keys = lines.select(key).union(unknown_member).distinct()
        origin = F.when(F.isnull(key), "unknown").otherwise("inferred")
        existing = table.read()
        if source is None:
            # A fact-only load never updates existing members, so shuffle only their keys.
            fact_keys = join_null_safe(
                fact_keys, existing.select(key), [key], "left_anti"
            )
            unchanged, to_merge = existing, existing.limit(0)
        else:
            unchanged, to_merge = existing.limit(0), existing
        candidates = [to_merge, fact_keys.withColumn("origin", origin)]
        if source is not None:
            candidates.append(
                source.filter(F.isnotnull(key)).withColumn("origin", F.lit("source"))
            )

        # Prefer source rows over placeholders, then incoming rows over existing ones.
        attributes = [column for column in SOURCE_SCHEMAS[name].names if column != key]
        precedence = F.struct(
            F.col("origin") == "source", F.isnull("member_id"), "origin", *attributes
        )
        members, new_member_count = materialize_and_observe(
            union_all(candidates, fill_missing=True)
            .groupBy(with_hash_prefix(key))
            .agg(
                F.max("member_id").alias("member_id"),
                F.coalesce(F.max("first_load"), F.lit(load_no)).alias("first_load"),
                F.max(precedence).alias("best"),
            )
            .select(key, "member_id", "first_load", "best.*")
            .select(table.schema.names),
            F.count_if(F.isnull("member_id")),
        )
        if new_member_count:
            max_id = existing.agg(F.zeroifnull(F.max("member_id"))).first()[0]
            ranked = rank_rows(members.filter(F.isnull("member_id")), [F.col(key)]).rows
            new_members = ranked.withColumn("member_id", F.col("position") + max_id)
            existing_members = members.filter(F.isnotnull("member_id"))
            members = existing_members.union(
                new_members.select(existing_members.columns)
            )
        table.replace(unchanged.unionByName(members))
