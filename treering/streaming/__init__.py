"""Structured Streaming jobs that update tables incrementally as logs, trees and documents arrive."""
