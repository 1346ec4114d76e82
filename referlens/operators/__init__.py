"""Relational operators of the referral dashboard, as DataFrame functions."""
