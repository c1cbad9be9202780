"""A Bayesian factor model with one view per cell line (Argelaguet et al. 2018, 2020).

    scaled(sample, line, gene) = sum over factors of score(sample) * weight(line, gene) + noise

Weights have a spike-and-slab prior whose sparsity and relevance are learned per cell line and factor. Scores
have a relevance prior per factor, and the noise is Gaussian per cell line and gene. Unmeasured matrix cells
are treated as missing, not zero.

`scaling` preprocesses the matrix, `tiles` partitions it across the cluster, `training` runs the training loop,
`steps` and `updates` implement the per-task computations, and `evaluation` assesses the fit.
"""
