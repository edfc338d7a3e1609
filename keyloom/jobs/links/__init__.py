"""Links between orgs, their envs (environments) and the lkcs (logical clusters) in each env.

``org_to_env`` maps an org (key) to an env (value); ``env_to_lkc`` maps an env to an lkc.
"""
