"""Streaming jobs that update their results as files arrive in a table's directory.

They take the same arguments as the batch jobs, plus a ``Pace``. When restarted with the
same ``output_dir``, a job resumes from its checkpoint and processes input exactly once.
"""
