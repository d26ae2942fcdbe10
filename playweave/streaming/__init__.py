"""Streaming jobs. Each takes a session and a data folder, and returns its stored result.

A job reads the files of its tables as a stream and keeps its checkpoint and results in
``output_dir``. By default it handles what has arrived and stops; started again on the same
``output_dir``, it goes on from there. With ``poll_seconds`` it keeps running, and
``files_per_batch`` bounds the size of a batch. No result depends on how late a row comes.
"""
