"""Column expressions for name normalisation, numeric handling, tail probabilities and report labels.

All expressions are evaluated in the JVM.
"""
