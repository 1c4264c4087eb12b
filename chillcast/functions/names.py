"""Name rules that give daily measures their roles.

The feature jobs find their inputs by substring matches on measure names
(``{sheet}_{column}``). Each rule exists twice: as a Python predicate, used
to pick columns of a wide table, and as a Column expression, used on a long
table of measure names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The measured quantity: daily refrigeration energy of the plant.
TARGET = "Consolidado EE_Frio (Kw)"

# Plant areas whose '(Kw)' meters are summed into '{area}_total', in order.
AREAS = ("Elaboracion", "Envasado", "Bodega", "Cocina", "Servicios")
AREA_UNIT = "(Kw)"

# Production columns contain 'Hl ' (with the space) and not 'Most'.
PRODUCTION_MARK = "Hl "
PRODUCTION_EXCLUDE = "Most"

# Goal columns: lower-cased name has one word of each group.
GOAL_WORDS = ("meta", "kpi", "objetivo")
GOAL_SUBJECTS = ("frio", "ee", "planta")

# Interaction inputs.
RESTO_SERV = "Consolidado EE_Resto Serv (Kw)"
MYCOM7_MARK = "Mycom 7"
AGUA_COND_WORDS = ("agua", "cond")

# Blank column titles exported by spreadsheets.
UNNAMED_MARK = "unnamed"

# Refrigeration totals at or above this are implausible.
IMPLAUSIBLE_LIMIT = 40000.0


def is_production(name: str) -> bool:
    return PRODUCTION_MARK in name and PRODUCTION_EXCLUDE not in name


def is_goal(name: str) -> bool:
    low = name.lower()
    return any(w in low for w in GOAL_WORDS) and any(s in low for s in GOAL_SUBJECTS)


def area_of(name: str) -> str | None:
    if AREA_UNIT not in name:
        return None
    for area in AREAS:
        if area in name:
            return area
    return None


def is_mycom7(name: str) -> bool:
    return MYCOM7_MARK in name


def is_agua_cond(name: str) -> bool:
    low = name.lower()
    return all(w in low for w in AGUA_COND_WORDS)


def is_unnamed(name: str) -> bool:
    return UNNAMED_MARK in name.lower()


def select_measures(names: list[str], all_of: tuple[str, ...] = (), any_of: tuple[str, ...] = (),
                    none_of: tuple[str, ...] = (), ignore_case: bool = False,
                    first: bool = False) -> list[str]:
    """Measure names matching substring rules, in the given order.

    A name is kept when it contains every word of ``all_of``, at least one of
    ``any_of`` (when given) and none of ``none_of``; ``first`` keeps only the
    first match in name order.
    """
    def norm(x: str) -> str:
        return x.lower() if ignore_case else x

    picked = [n for n in names
              if all(norm(w) in norm(n) for w in all_of)
              and (not any_of or any(norm(w) in norm(n) for w in any_of))
              and not any(norm(w) in norm(n) for w in none_of)]
    return sorted(picked)[:1] if first else picked


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def production_expr(name: Column) -> Column:
    return name.contains(PRODUCTION_MARK) & ~name.contains(PRODUCTION_EXCLUDE)


def goal_expr(name: Column) -> Column:
    low = F.lower(name)
    return _any([low.contains(w) for w in GOAL_WORDS]) & _any([low.contains(s) for s in GOAL_SUBJECTS])


def area_expr(name: Column) -> Column:
    expr = F.lit(None).cast("string")
    for area in reversed(AREAS):
        expr = F.when(name.contains(area), F.lit(area)).otherwise(expr)
    return F.when(name.contains(AREA_UNIT), expr)


def mycom7_expr(name: Column) -> Column:
    return name.contains(MYCOM7_MARK)


def agua_cond_expr(name: Column) -> Column:
    low = F.lower(name)
    return _all([low.contains(w) for w in AGUA_COND_WORDS])


def unnamed_expr(name: Column) -> Column:
    return F.lower(name).contains(UNNAMED_MARK)


def col(name: str) -> Column:
    """A column by name, quoted so names with dots or spaces work."""
    return F.col("`" + name.replace("`", "``") + "`")
