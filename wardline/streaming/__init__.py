"""Result tables updated incrementally from streams of facts, stays and visits.

Clinical records can arrive months late and must still be included, so no stream uses a watermark.
Each stream stores its table and checkpoint in one directory and resumes from there on restart.
"""
