"""Column-expression helpers.  Each returns a Column and runs inside Spark's codegen,
except :func:`viewpulse.functions.text.fold_ascii`, a vectorised pandas helper."""
