"""Continuous versions of the cleaning, ingestion and per-key jobs.

Each stream keeps its progress in a checkpoint folder and writes through a
sink that makes replays harmless, so a stopped stream resumes without loss or
duplicate output; run with ``availableNow`` it processes everything landed
so far and stops."""
