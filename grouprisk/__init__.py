"""grouprisk: group-fair model training and auditing on Spark DataFrames.

The library trains models whose worst group's error is as small as possible
(minimax), or whose overall error is least while every group's error stays
under a bound, or whose group errors are pushed towards the population's. It
also audits logged predictions and saved models per group, and reports the
trade-off between population error and worst-group error.

Layout:

- ``sources``: readers and writers (delimited text, raw census and credit
  lines, prepared datasets, saved run tables, generated data).
- ``functions``: ``Column`` expressions for losses and model scores.
- ``operators``: DataFrame-to-DataFrame steps (group dictionaries, encoders,
  splits, row weights, group metrics, running mixtures, Pareto frontiers).
- ``learners``: weighted learners whose passes over the rows run on executors
  (least squares from QR factors, logistic regression by Newton passes,
  perceptron, one-hidden-layer network).
- ``training``: the reweighting loops (minimax, bounded, equal error).
- ``plans``: end-to-end jobs over a folder of tables, one per report,
  including the bound sweeps.
- ``streaming``: continuously maintained reports over an arriving log.
"""

__version__ = "0.1.0"
