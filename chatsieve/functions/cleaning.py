"""Cleaning rules for raw chat text: remove emoji codes and disallowed characters."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, regexp_extract_all, regexp_replace

# Names of the chat client's emoji, which appear in exported text as [name].
EMOJI_NAMES = """
微笑 撇嘴 色 发呆 得意 流泪 害羞 闭嘴 睡 大哭 尴尬 发怒 调皮 呲牙 惊讶 难过 囧 抓狂 吐 偷笑 愉快 白眼
傲慢 困 惊恐 流汗 憨笑 悠闲 奋斗 咒骂 疑问 嘘 晕 衰 骷髅 敲打 再见 擦汗 抠鼻 鼓掌 坏笑 左哼哼 右哼哼 哈欠
鄙视 委屈 快哭了 阴险 亲亲 可怜 菜刀 西瓜 啤酒 咖啡 猪头 玫瑰 凋谢 嘴唇 爱心 心碎 蛋糕 炸弹 便便 月亮 太阳 拥抱
强 弱 握手 胜利 抱拳 勾引 拳头 OK 跳跳 发抖 怄火 转圈 捂脸 嘿哈 奸笑 机智 皱眉 耶 红包 福 鸡 闪电
""".split()

# The common CJK range (U+4E00 to U+9FA5) and the regex character class that cleaning retains.
CJK_FIRST, CJK_LAST = "一", "龥"
ALLOWED_CHARACTERS = f"0-9 ,{CJK_FIRST}-{CJK_LAST}"

_EMOJI_CODE_PATTERN = rf"\[(?:{'|'.join(EMOJI_NAMES)})\]"


def remove_emoji(text: Column | str) -> Column:
    """Remove known emoji codes in a single pass. A code formed by removing another one is left in place."""
    return regexp_replace(text, _EMOJI_CODE_PATTERN, "")


def cleaned(text: Column | str) -> Column:
    """Remove known emoji codes and all characters except digits, spaces, commas and common CJK characters.

    A single regex scan does both: it captures runs of allowed characters and skips each known code as a whole,
    since the emoji name would otherwise be captured too.
    """
    return concat_ws(
        "",
        regexp_extract_all(
            text, lit(f"([{ALLOWED_CHARACTERS}]+)|{_EMOJI_CODE_PATTERN}"), 1
        ),
    )


def extract_bracketed_names(text: Column | str) -> Column:
    """Extract the name from every innermost [name], including duplicates and names that are not known emoji."""
    return regexp_extract_all(text, lit(r"\[([^\[\]]+)\]"), 1)
