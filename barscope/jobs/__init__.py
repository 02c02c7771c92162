"""Batch jobs. Each reads its inputs, writes its outputs to a warehouse and reports the result."""
