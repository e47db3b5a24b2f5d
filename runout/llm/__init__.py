"""Operators that turn raw text and chat logs into training data for language models."""
