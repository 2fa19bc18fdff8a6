"""Class counts and stratified cross-validation fold assignment."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.domain import LABEL
from lendscope.errors import TrainingDataError
from lendscope.operators.ordered import slice_by_hash, get_values_at_ranks

MAX_FOLDS = 5
MIN_LOANS_FOR_FOLDS = 6
SHUFFLE_SEED = 42

# Validation modes recorded in bundles and reports.
CROSS_VALIDATION = "stratified_cross_validation"
IN_SAMPLE = "training_fallback"


@dataclass(frozen=True)
class ClassBalance:
    """Counts of non-defaulted and defaulted loans, indexed by label. Both must be positive."""

    sizes: tuple[int, int]

    def __post_init__(self) -> None:
        if not all(self.sizes):
            raise TrainingDataError(
                f"Training needs both classes, but there are {self.sizes[0]} sound and {self.sizes[1]} defaulted loans."
            )

    @classmethod
    def of(cls, loans: DataFrame) -> ClassBalance:
        return cls(
            tuple(
                loans.selectExpr(
                    f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)"
                ).first()
            )
        )

    @property
    def loans(self) -> int:
        return sum(self.sizes)

    def weight(self, label: int) -> float:
        """Return the per-loan weight for ``label`` that gives both classes the same total weight."""
        return self.loans / (2 * self.sizes[label])

    @property
    def folds(self) -> int:
        """The number of folds, each containing both classes; 0 if the dataset is too small to split."""
        folds = min(MAX_FOLDS, *self.sizes)
        return folds if folds > 1 and self.loans >= MIN_LOANS_FOR_FOLDS else 0

    @property
    def validation_mode(self) -> str:
        return CROSS_VALIDATION if self.folds else IN_SAMPLE

    def without_fold(self, fold: int | None) -> ClassBalance:
        """Return the class counts after holding out ``fold``, using the same boundaries as ``assign_folds``."""
        if fold is None:
            return self
        held_out_sizes = (
            size * (fold + 1) // self.folds - size * fold // self.folds
            for size in self.sizes
        )
        return ClassBalance(
            tuple(
                size - held_out_size
                for size, held_out_size in zip(self.sizes, held_out_sizes)
            )
        )


def assign_folds(loans: DataFrame, folds: int, seed: int = SHUFFLE_SEED) -> Column:
    """Return a column with each loan's fold, or null if ``folds`` is 0. Each class needs at least ``folds`` loans.

    Each class is ordered by a hash of the loan ID and split into ranges whose sizes differ by at most one. Only the
    boundary hashes are looked up, so ``loans`` is not repartitioned, and the result is independent of row order and
    partitioning.
    """
    if not folds:
        return F.expr("int(NULL)")
    hash_sql = f"xxhash64({seed}, loan_id)"
    hashed = slice_by_hash(loans.selectExpr(LABEL, f"{hash_sql} AS draw"), "draw")
    boundary_ranks = {
        f"cut_{fold}": f"(group_size * {fold}) div {folds}" for fold in range(1, folds)
    }
    when_clauses = (
        f"WHEN {row[LABEL]} THEN "
        + " + ".join(
            f"int({hash_sql} >= {row[boundary]}L)" for boundary in boundary_ranks
        )
        for row in get_values_at_ranks(hashed, LABEL, "draw", boundary_ranks).collect()
    )
    return F.expr(f"CASE {LABEL} {' '.join(when_clauses)} END")
