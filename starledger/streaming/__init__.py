"""Structured Streaming over the delivered sales files.

Files land in a folder as they arrive; each query reads them with the file
stream source, keeps its progress in a checkpoint folder, and publishes each
micro-batch's output once as its own ``batch_id=<n>`` folder (staged, then
renamed), so a batch replayed after a failure finds its output already there
and a restart resumes where the checkpoint stopped: no line is lost or
written twice, and nothing is ever deleted.
"""
