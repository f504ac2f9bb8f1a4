"""Structured Streaming jobs that keep tables up to date as files arrive.

Orders can arrive more than a year late and must still be counted, so no job sets a watermark. Every
job can be stopped at any point and resumes from its checkpoint without losing or duplicating rows.
"""
