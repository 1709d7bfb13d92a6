"""Reusable ``DataFrame -> DataFrame`` building blocks.

* ``ranking``   -- global running totals, dense codes and running maxima without a
  single-partition window (range buckets, per-bucket offsets, windows inside buckets).
* ``split``     -- exact seeded train/test splits, hash splits, stratified folds.
* ``profile``   -- summary records, describe with exact or approximate quartiles, exact
  distributed quantiles, missing-value and case counts.
* ``encode``    -- indicator levels (bounded vocabularies), ordinal and frequency codes.
* ``metrics``   -- exact ROC area and curve, calibration, Brier, RMSE, accuracy.
* ``selection`` -- kNN mutual information and chi-square feature scores.
* ``joins``     -- lookup joins that stay balanced when a few keys hold most rows.
* ``latest``    -- latest-delivery-wins reduction of review records.
"""
