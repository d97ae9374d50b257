"""Models trained with Spark ML.

Each model follows the same three steps: build examples, ``fit`` a pipeline on a training set, and
``score`` examples with the fitted pipeline, which ``ModelStore`` persists between runs.
"""
