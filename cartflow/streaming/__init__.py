"""Structured Streaming jobs built from the operators.

Records are assigned to 2-second batches by their timestamp, so a replay of
the same records produces the same batches and stamps as the first run.
Each job writes through ``foreachBatch`` into folders keyed by the
micro-batch id, which makes a retried micro-batch overwrite its own output;
Spark records the micro-batch as committed only after the handler returns,
that is after every write of the batch.
"""

from cartflow.streaming.runner import run_until_done

__all__ = ["run_until_done"]
