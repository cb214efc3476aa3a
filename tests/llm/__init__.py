"""Tests for the corpus operators. All inline texts, addresses and chats are synthetic."""
