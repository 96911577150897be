"""Tests for funnelkit."""
