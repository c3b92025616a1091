"""Operators for wide tables with hundreds of numeric fields.

Each row stores its first field as ``case_id`` and the rest in the array ``field_values``. Spark plans and compiles
this layout in constant time, whereas one expression per field generates code that exceeds JVM compilation limits.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Header:
    """The field names of a wide table, with helpers for building column expressions from them."""

    names: Sequence[str]

    def field(self, name: str) -> Column:
        """Return the named field as a numeric column."""
        index = self.names.index(name)
        return (
            F.col("field_values")[index - 1]
            if index
            else F.col("case_id").try_cast("double")
        )

    def family_members(
        self, prefixes: Mapping[str, Sequence[str]]
    ) -> dict[str, list[int]]:
        """Map each column family to its ``field_values`` indexes, assigning fields to the first matching family by prefix."""
        members = {family: [] for family in prefixes}
        for index, name in enumerate(self.names[1:]):
            family = next(
                (
                    family
                    for family in prefixes
                    if name.startswith(tuple(prefixes[family]))
                ),
                None,
            )
            if family is not None:
                members[family].append(index)
        return members

    def family_sums(self, prefixes: Mapping[str, Sequence[str]]) -> dict[str, Column]:
        """Return a row-wise sum expression for each column family. A family with no fields sums to 0."""

        def sum_fields(indexes: list[int]) -> Column:
            index_array = F.expr(
                f"cast(array({', '.join(map(str, indexes))}) AS array<int>)"
            )
            return F.aggregate(
                index_array,
                F.lit(0.0),
                lambda acc, index: acc + F.col("field_values")[index],
            )

        return {
            family: sum_fields(indexes)
            for family, indexes in self.family_members(prefixes).items()
        }

    def unpack(self, df: DataFrame) -> DataFrame:
        """Expand each field into a non-nullable column, appending underscores to empty or duplicate names."""
        passthrough_cols = [
            name for name in df.columns if name not in ("case_id", "field_values")
        ]
        used_names = {"", *(name.lower() for name in passthrough_cols)}
        quoted_names = []
        for name in self.names:
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            quoted_names.append(_quote_identifier(name))
        value_exprs = (
            f"coalesce(field_values[{i}], 0D) AS {name}"
            for i, name in enumerate(quoted_names[1:])
        )
        return df.selectExpr(
            *map(_quote_identifier, passthrough_cols),
            f"coalesce(case_id, '') AS {quoted_names[0]}",
            *value_exprs,
        )


def pack(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pack columns into ``case_id`` and ``field_values``, reversing ``Header.unpack``.

    The columns not listed in ``keep`` must be an id followed by numeric columns.
    """
    id_col, *value_cols = (
        _quote_identifier(name) for name in df.columns if name not in keep
    )
    values_expr = (
        f"cast(array({', '.join(value_cols)}) AS array<double>) AS field_values"
    )
    return df.selectExpr(
        *map(_quote_identifier, keep), f"string({id_col}) AS case_id", values_expr
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
