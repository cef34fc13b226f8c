"""Fit several candidate models in the same Spark jobs.

Candidate models over one fixed row set differ only in which design columns
they use.  Each candidate masks the columns it lacks, and k candidates cost one
scan per IRLS step instead of k.  With a canonical link they share the rows;
otherwise, and for models by group, the prepared rows are crossed with a tiny
table of candidate ids and fitted with `by=candidate`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .glm import CANONICAL, INTERCEPT, Family, GlmFit, GroupFit, MatrixBlocks, fit_glm, fit_masks, model_frame

CAND = "_cand"


def fit_candidates(
    df: DataFrame,
    response,
    terms: list[tuple[str, Column]],
    masks: list[list[bool]],
    family: str | Family = "binomial",
    link: str = "logit",
    weight=None,
    offset=None,
    complete_on: list[tuple[str, Column]] | None = None,
    by: list[str] | tuple = (),
) -> tuple[GlmFit, list]:
    """Fit one model per mask over the same rows; returns the fits in mask order.

    Rows are those complete for every column in `terms` (and `complete_on`),
    so all candidates share one row set.  With `by`, every group gets every
    candidate and the result is a list (per mask) of {group key: GroupFit}.
    """
    by = list(by)
    all_terms = list(terms) + list(complete_on or [])
    mf = model_frame(df, response, all_terms, weight, offset, by)
    p = len(terms)
    fam = family if isinstance(family, Family) else Family(family)
    if not by and (fam.base, link) in CANONICAL:
        with MatrixBlocks(mf, p, fam) as blocks:
            return _fit_shared(blocks, terms, masks, fam, link)
    spark = df.sparkSession
    cands = spark.range(len(masks)).select(F.col("id").cast("int").alias(CAND))
    # At most a few dozen candidate ids: broadcast, rows are copied per candidate.
    keep = ["_y", "_m", "_off"] + [f"_x{j}" for j in range(p)]
    prepared = mf.select(*by, *keep).crossJoin(F.broadcast(cands)).select(*by, CAND, *keep)
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = fit_glm(
            None,
            None,
            terms,
            family,
            link,
            by=[*by, CAND],
            prepared=prepared,
            fixed_active=_MaskLookup(masks),
        )
    finally:
        prepared.unpersist()
    if not by:
        by_id = {g.key[0]: g for g in fit.groups}
        return fit, [by_id.get(i) for i in range(len(masks))]
    out = [dict() for _ in masks]
    for g in fit.groups:
        out[g.key[-1]][tuple(g.key[:-1])] = g
    return fit, out


def _fit_shared(blocks: MatrixBlocks, terms, masks, family: Family, link: str, near: np.ndarray | None = None) -> tuple[GlmFit, list]:
    fit = fit_masks(blocks, [t for t, _ in terms], masks, family, link, CAND, near)
    by_id = {g.key[0]: g for g in fit.groups}
    return fit, [by_id.get(i) for i in range(len(masks))]


class _MaskLookup(dict):
    """Mask by candidate id, the last element of every group key."""

    def __init__(self, masks):
        super().__init__()
        self._masks = [np.asarray(m, dtype=bool) for m in masks]

    def __contains__(self, key):
        return True

    def __getitem__(self, key):
        return self._masks[key[-1]]

    def __bool__(self):
        return True


@dataclass
class TermGroup:
    """A model term: one or more design columns removed together."""

    name: str
    columns: list[int]


def term_mask(p: int, groups: list[TermGroup], kept: list[str]) -> list[bool]:
    mask = [False] * p
    mask[0] = True  # intercept
    for g in groups:
        if g.name in kept:
            for j in g.columns:
                mask[j] = True
    return mask


def backward_aic(
    df: DataFrame,
    response,
    terms: list[tuple[str, Column]],
    groups: list[TermGroup],
    family: str | Family = "binomial",
    link: str = "logit",
    aic_fn=None,
):
    """Backward elimination by AIC over whole terms.

    Returns (steps, final kept term names, final GroupFit).  Each round fits
    every single-term removal together; ties go to the term listed first.
    With a canonical link the rows are packed once for all rounds, and removals
    are fitted from the coefficients of the model before.
    """
    if terms[0][0] != INTERCEPT:
        raise ValueError("the first term must be the intercept")
    p = len(terms)
    aic_fn = aic_fn or (lambda g: g.deviance + 2.0 * g.rank)
    fam = family if isinstance(family, Family) else Family(family)
    if (fam.base, link) in CANONICAL:
        with MatrixBlocks(model_frame(df, response, terms), p, fam) as blocks:
            return _eliminate(p, groups, aic_fn, lambda masks, near: _fit_shared(blocks, terms, masks, fam, link, near)[1])
    return _eliminate(p, groups, aic_fn, lambda masks, _: fit_candidates(df, response, terms, masks, fam, link)[1])


def _eliminate(p: int, groups: list[TermGroup], aic_fn, fit_all):
    kept = [g.name for g in groups]
    (full,) = fit_all([term_mask(p, groups, kept)], None)
    current = aic_fn(full)
    steps = [dict(step=0, removed_term=None, aic=current, n_coefficients=full.rank)]
    best_fit = full
    step = 0
    while kept:
        trials = [[t for t in kept if t != drop] for drop in kept]
        fits = fit_all([term_mask(p, groups, k) for k in trials], best_fit.beta)
        aics = [aic_fn(f) for f in fits]
        best = min(range(len(kept)), key=lambda i: (aics[i], i))
        if not aics[best] < current:
            break
        step += 1
        removed = kept[best]
        kept = trials[best]
        current = aics[best]
        best_fit = fits[best]
        steps.append(dict(step=step, removed_term=removed, aic=current, n_coefficients=best_fit.rank))
    return steps, kept, best_fit
